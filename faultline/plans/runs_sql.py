"""Plain SQL statements of what the run-board jobs compute, for checking them against an
independent engine (DuckDB) over the same tables registered as views by name."""

LEADERBOARD_CATALOG_SQL = """
SELECT board_id, count(*)::BIGINT AS n_rows, count_if(status = 'success')::BIGINT AS n_success,
       count_if(status = 'failed')::BIGINT AS n_failed
FROM run_board GROUP BY board_id
"""

SELECT_BEST_RUN_SQL = """
SELECT board_id, run_id, position, f1, f1 IS NULL AS fallback FROM (
  SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY f1 DESC NULLS LAST, position) AS r
  FROM run_board WHERE status = 'success') WHERE r = 1
"""

DUPLICATE_RUN_IDS_SQL = """
SELECT board_id, run_id, count(*)::BIGINT AS n_rows, list_sort(list(position)) AS positions
FROM run_board GROUP BY board_id, run_id HAVING count(*) > 1
"""

LINK_RUNS_SQL = """
SELECT b.entry_id, b.board_id, b.run_id,
       coalesce(strpos(b.run_dir, 'artifacts/') > 0 AND EXISTS (
         SELECT 1 FROM run_files f
         WHERE f.path = substr(b.run_dir, strpos(b.run_dir, 'artifacts/')) || '/run_summary.json'), false) AS linked
FROM run_board b
"""

METRICS_LONG_SQL = """
SELECT board_id, position, run_id, metric, value FROM (
  SELECT board_id, position, run_id, precision, recall, f1, roc_auc, pr_auc, rca_hit_at_5
  FROM run_board WHERE status = 'success')
UNPIVOT (value FOR metric IN (precision, recall, f1, roc_auc, pr_auc, rca_hit_at_5))
"""

WORKFLOW_SUMMARY_SQL = """
WITH b AS (
  SELECT *, CASE WHEN starts_with(regexp_extract(board_id, 'artifacts/([^/]*)', 1), 'train') THEN 'train'
                 ELSE 'infer' END AS mode
  FROM run_board
),
best AS (
  SELECT board_id, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY f1 DESC NULLS LAST, position) AS r
    FROM b WHERE status = 'success') WHERE r = 1
),
first AS (
  SELECT board_id, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY position) AS r
    FROM b WHERE status = 'success') WHERE r = 1
)
SELECT b.board_id, b.mode, count(*)::BIGINT AS n_runs, count_if(b.status = 'success')::BIGINT AS n_success,
       count_if(b.status = 'failed')::BIGINT AS n_failed,
       any_value(CASE WHEN b.mode = 'train' THEN best.run_id ELSE first.run_id END) AS chosen_run_id
FROM b LEFT JOIN best USING (board_id) LEFT JOIN first USING (board_id)
GROUP BY b.board_id, b.mode
"""

FAILED_RUN_REPORT_SQL = """
WITH f AS (
  SELECT board_id, position, run_id, error,
         list_transform(string_split_regex(error, '\\r?\\n'), lambda s: trim(s, ' \\t\\r\\n')) AS lines
  FROM run_board WHERE status = 'failed'
)
SELECT board_id, position, run_id,
       CASE WHEN len(list_filter(lines, lambda s: s <> '')) > 0
            THEN list_filter(lines, lambda s: s <> '')[-1] END AS error_line,
       CASE WHEN error IS NULL THEN 0 ELSE len(list_filter(lines, lambda s: starts_with(s, 'File '))) END::INT
         AS n_frames
FROM f
"""

RUN_CATALOG_SQL = """
WITH s AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS run_dir, body FROM run_files
  WHERE ends_with(path, '/run_summary.json') AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
o AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS run_dir, list(DISTINCT name ORDER BY name) AS outputs
  FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM run_files)
  WHERE name IN ('predictions.csv', 'root_causes.csv', 'segment_root_causes.csv', 'event_matches.csv')
  GROUP BY 1
)
SELECT s.path, s.run_dir, json_extract_string(body, '$.run_id') AS run_id,
       json_extract_string(body, '$.workflow') AS workflow, json_extract_string(body, '$.mode') AS mode,
       json_extract_string(body, '$.detector.name') AS detector_name,
       json_extract_string(body, '$.threshold.strategy') AS threshold_strategy,
       json_extract_string(body, '$.generated_at') AS generated_at, coalesce(o.outputs, []::VARCHAR[]) AS outputs
FROM s LEFT JOIN o USING (run_dir)
"""


OPEN_BOARD_RUNS_SQL = f"""
WITH k AS (SELECT DISTINCT substr(run_dir, instr(run_dir, 'artifacts/') + 10) AS id
           FROM ({RUN_CATALOG_SQL}) WHERE instr(run_dir, 'artifacts/') > 0),
b AS (SELECT entry_id, CASE WHEN instr(run_dir, 'artifacts/') > 0
                            THEN substr(run_dir, instr(run_dir, 'artifacts/') + 10) END AS asked FROM run_board)
SELECT entry_id, asked, coalesce(k.id, (SELECT max(id) FROM k)), k.id IS NULL
FROM b LEFT JOIN k ON k.id = b.asked
"""

RUN_LEADERBOARD_LOOKUP_SQL = """
WITH asked AS (
  SELECT file_id, 'artifacts/' || json_extract_string(body, '$.workflow') || '/leaderboard.csv' AS requested
  FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body END AS body FROM run_files
        WHERE ends_with(path, '/run_summary.json'))
  WHERE json_type(body) = 'OBJECT'),
opened AS (
  SELECT file_id, requested, requested IS NULL OR requested NOT IN (SELECT board_id FROM run_board) AS fell_back
  FROM asked),
best AS (
  SELECT board_id, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY f1 DESC NULLS LAST, position, entry_id) AS r
    FROM run_board WHERE status = 'success') WHERE r = 1)
SELECT o.file_id, o.requested, b.board_id, o.fell_back,
       (SELECT count(*) FROM run_board x WHERE x.board_id = b.board_id)::BIGINT, best.run_id
FROM opened o
LEFT JOIN (SELECT DISTINCT board_id FROM run_board) b
  ON b.board_id = CASE WHEN o.fell_back THEN (SELECT min(board_id) FROM run_board) ELSE o.requested END
LEFT JOIN best ON best.board_id = b.board_id
"""
