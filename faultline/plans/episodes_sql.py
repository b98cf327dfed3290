"""The plain SQL statement of the episode leaderboard, for checking the job on small tables."""

from __future__ import annotations

from faultline.plans.neighbours_sql import _lof, _scaled
from faultline.plans.telemetry_sql import CLEAN_CTE, LABELS_CTE

EPISODE_LEADERBOARD_SQL = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}, {_lof(35, _scaled("complete"))},
test AS (
  SELECT c.machine_id, c.seq, c.ts, l.label, s.anomaly_score
  FROM clean c LEFT JOIN labels l ON l.machine_id = c.machine_id AND l.ts = c.ts
  LEFT JOIN (SELECT * FROM scores WHERE machine_id IN (SELECT machine_id FROM tr GROUP BY machine_id HAVING count(*) > 1)) s
         ON s.machine_id = c.machine_id AND s.seq = c.seq
  WHERE c.split = 'test'
),
th AS (
  SELECT machine_id, unnest([0, 1, 2, 3]) AS position, unnest(['default', 'percentile_95', 'percentile_97', 'stddev_3']) AS rule,
         unnest([1.5, quantile_cont(anomaly_score, 0.95), quantile_cont(anomaly_score, 0.97),
                 avg(anomaly_score) + 3 * stddev_pop(anomaly_score)]) AS t
  FROM test GROUP BY machine_id
),
stretches AS (SELECT *, count_if(label = 0) OVER (PARTITION BY machine_id ORDER BY seq) AS episode FROM test),
episodes AS (SELECT machine_id, episode, min(seq) AS a, max(seq) AS b, min(ts) AS began
             FROM stretches WHERE label = 1 GROUP BY machine_id, episode),
flagged AS (
  SELECT machine_id, position, seq, ts, seq - row_number() OVER (PARTITION BY machine_id, position ORDER BY seq) AS alarm
  FROM test JOIN th USING (machine_id) WHERE anomaly_score > t
),
matched AS (SELECT f.*, e.episode, e.began FROM flagged f
            LEFT JOIN episodes e ON e.machine_id = f.machine_id AND f.seq BETWEEN e.a AND e.b),
caught AS (
  SELECT machine_id, position, count(*) AS n_caught, avg(delay) AS mean_delay_s
  FROM (SELECT machine_id, position, (epoch_us(min(ts)) - epoch_us(min(began))) / 1e6 AS delay
        FROM matched WHERE episode IS NOT NULL GROUP BY machine_id, position, episode)
  GROUP BY machine_id, position
),
alarms AS (
  SELECT machine_id, position, count(*) AS n_alarms, count_if(missed) AS n_false
  FROM (SELECT machine_id, position, bool_and(episode IS NULL) AS missed FROM matched GROUP BY machine_id, position, alarm)
  GROUP BY machine_id, position
),
board AS (
  SELECT th.machine_id, th.position, 'lof__' || th.rule AS run_id, coalesce(n.n, 0) AS n_episodes,
         coalesce(n_caught, 0) AS n_caught, coalesce(n_alarms, 0) AS n_alarms, coalesce(n_false, 0) AS n_false, mean_delay_s
  FROM th LEFT JOIN (SELECT machine_id, count(*) AS n FROM episodes GROUP BY machine_id) n USING (machine_id)
  LEFT JOIN caught USING (machine_id, position) LEFT JOIN alarms USING (machine_id, position)
),
rated AS (
  SELECT *, CASE WHEN n_caught > 0 THEN 2 / (n_episodes / n_caught + n_alarms / (n_alarms - n_false)) ELSE 0 END AS f1
  FROM board
)
SELECT machine_id, position::INT AS position, run_id, n_episodes, n_caught, n_alarms, n_false, f1::DOUBLE AS f1, mean_delay_s,
       row_number() OVER (PARTITION BY machine_id ORDER BY round(f1, 12) DESC, position) = 1 AS chosen
FROM rated
"""
