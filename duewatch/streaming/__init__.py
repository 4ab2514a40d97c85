"""Structured Streaming jobs that process files as they arrive and persist their results to tables.

Rows may arrive days late and must still be counted, so no job uses a watermark. Each write is labelled
with its batch ID, which makes replaying a batch after a restart idempotent.

The `sql` directory holds DuckDB reference queries that the tests use to verify the jobs' final results.
"""
