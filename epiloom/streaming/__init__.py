"""Structured Streaming jobs over the feed files.

Each job processes all available data and then stops; a rerun on the same warehouse resumes from
its checkpoint. Reports can arrive months late, so no job uses a watermark or drops late rows.
"""
