"""Data quality checks for invalid or missing feed data and its impact on the reports."""
