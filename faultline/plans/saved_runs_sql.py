"""Plain SQL of scoring with each machine's saved LOF run, for checking the job against an
independent engine (DuckDB) over the same tables registered as views by name."""

from __future__ import annotations

from faultline.plans.neighbours_sql import LOF_BENCHMARK_GRID_SQL, LOF_DETECTOR_RUN_SQL
from faultline.plans.telemetry_sql import CLEAN_CTE, _each

SAVED_RUN_THRESHOLD_SQL = f"""
WITH {CLEAN_CTE},
board AS ({LOF_BENCHMARK_GRID_SQL}),
scores AS ({LOF_DETECTOR_RUN_SQL}),
rules AS (
  SELECT machine_id, substring(run_id, 6) AS saved_rule FROM board
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY f1 DESC NULLS LAST, position) = 1
),
cuts AS (
  SELECT machine_id, quantile_cont(anomaly_score, 0.95) AS p95, quantile_cont(anomaly_score, 0.97) AS p97,
         avg(anomaly_score) + 3 * stddev_pop(anomaly_score) AS sd3
  FROM scores GROUP BY machine_id
)
SELECT c.machine_id, c.seq, anomaly_score, saved_rule,
       (anomaly_score > CASE saved_rule WHEN 'default' THEN 1.5 WHEN 'percentile_95' THEN p95
                                        WHEN 'percentile_97' THEN p97 ELSE sd3 END)::INT AS prediction,
       (anomaly_score > p95)::INT AS prediction_requested
FROM clean c LEFT JOIN scores USING (machine_id, seq) LEFT JOIN rules USING (machine_id) LEFT JOIN cuts USING (machine_id)
WHERE c.split = 'test' AND {_each("c.{c} IS NOT NULL", " AND ")}
"""
