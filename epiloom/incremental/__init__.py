"""Incremental table updates for late-arriving and corrected reports.

Each merge keeps the highest-ranked version of a row under a deterministic ordering. Merges are
therefore order-independent and idempotent, so a batch can be replayed after an interrupted run.
"""
