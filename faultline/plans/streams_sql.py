"""Plain SQL of the table that batch-by-batch merges end with, for checking it against an
independent engine (DuckDB) over the same tables."""

MERGE_TELEMETRY_BATCHES_SQL = """
SELECT machine_id, ts, reading_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS r
  FROM machine_telemetry) WHERE r = 1
"""
