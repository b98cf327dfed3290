"""Plain SQL statements of the recurring reports, for checking them against an independent
engine (DuckDB) over the same tables registered as views by name. The nightly report reads
every window of days anew; the rig report compares all pairs of rows within a rig."""

from __future__ import annotations

from faultline.plans.neighbours_sql import _lof
from faultline.plans.telemetry_sql import CLEAN_CTE, N_CHANNELS, _each
from faultline.sources.sensors import SENSORS

NIGHTLY_FLEET_REPORT_SQL = f"""
WITH {CLEAN_CTE},
cells AS (
  SELECT machine_id, ts::DATE AS day, split, ts, unnest(range({N_CHANNELS})) AS pos, unnest([{_each("{c}")}]) AS x FROM clean
),
days AS (SELECT DISTINCT machine_id, day FROM cells WHERE split = 'test'),
stats AS (
  SELECT d.machine_id, d.day, pos, avg(x) AS m, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS s,
         CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_samp(x) END AS ss
  FROM days d JOIN cells r ON r.machine_id = d.machine_id AND r.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL
),
floors AS (
  SELECT machine_id, day, greatest(coalesce(quantile_cont(ss, 0.1) FILTER (ss > 0), 0), 1e-3) AS floor
  FROM stats GROUP BY ALL
),
z AS (
  SELECT c.machine_id, c.day, c.ts, c.pos, (x - m) / s AS z, abs(x - m) / greatest(ss, floor) AS part
  FROM cells c LEFT JOIN stats USING (machine_id, day, pos) LEFT JOIN floors USING (machine_id, day)
  WHERE c.split = 'test'
),
scores AS (SELECT machine_id, day, ts, avg(z * z) AS score FROM z GROUP BY ALL),
cut AS (
  SELECT machine_id, day, count(*) AS n_readings, quantile_cont(score, 0.97) AS threshold FROM scores GROUP BY ALL
),
flagged AS (SELECT machine_id, day, ts FROM scores JOIN cut USING (machine_id, day) WHERE score > threshold),
n AS (SELECT machine_id, day, count(*) AS n_flagged FROM flagged GROUP BY ALL),
parts AS (SELECT machine_id, day, pos, avg(part) AS part FROM z JOIN flagged USING (machine_id, day, ts) GROUP BY ALL),
top AS (
  SELECT machine_id, day, 'channel_' || pos AS top_feature FROM parts WHERE part IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY machine_id, day ORDER BY part DESC, pos) = 1
)
SELECT machine_id, day, n_readings, threshold, coalesce(n_flagged, 0) AS n_flagged, top_feature
FROM cut LEFT JOIN n USING (machine_id, day) LEFT JOIN top USING (machine_id, day)
"""


def _sensors(template: str, sep: str = ", ") -> str:
    return sep.join(template.format(c=c) for c in SENSORS)


RIG_SCALED_CTE = f"""
complete AS (SELECT * FROM log WHERE {_sensors("{c} IS NOT NULL", " AND ")}),
stats AS (
  SELECT machine_id, {_sensors("avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}")}
  FROM complete WHERE split = 'train' GROUP BY machine_id HAVING count(*) >= 2
),
scaled AS (
  SELECT machine_id, split, seq, [{_sensors("({c} - m_{c}) / s_{c}")}]::DOUBLE[] AS v FROM complete JOIN stats USING (machine_id)
),
tr AS (SELECT * FROM scaled WHERE split = 'train'),
te AS (SELECT * FROM scaled WHERE split = 'test')"""

RIG_FAULT_REPORT_SQL = f"""
WITH log AS (
  SELECT rig_id AS machine_id, split, datetime, anomaly::INT AS anomaly,
         row_number() OVER (PARTITION BY rig_id, split ORDER BY datetime, log_id) - 1 AS seq,
         {_sensors("CASE WHEN lower({c}::VARCHAR) NOT LIKE '%nan%' THEN {c} END AS {c}")}
  FROM sensor_log
), {_lof(35, RIG_SCALED_CTE)},
flags AS (
  SELECT machine_id, seq FROM scores
  JOIN (SELECT machine_id, quantile_cont(anomaly_score, 0.97) AS cut FROM scores GROUP BY ALL) USING (machine_id)
  WHERE anomaly_score > cut
),
islands AS (
  SELECT machine_id, seq, anomaly, sum(1 - anomaly) OVER (PARTITION BY machine_id ORDER BY seq) AS island
  FROM log WHERE split = 'test' AND anomaly IS NOT NULL
),
faults AS (
  SELECT machine_id, min(seq) AS start_seq, max(seq) AS end_seq,
         row_number() OVER (PARTITION BY machine_id ORDER BY min(seq)) - 1 AS fault_id
  FROM islands WHERE anomaly = 1 GROUP BY machine_id, island
),
cells AS (
  SELECT machine_id, split, seq, unnest(range({len(SENSORS)})) AS pos, unnest([{_sensors("'{c}'")}]) AS name,
         unnest([{_sensors("{c}")}]) AS x FROM log
),
spread AS (
  SELECT machine_id, pos, avg(x) AS m, CASE WHEN min(x) = max(x) OR count(x) < 2 THEN 0 ELSE stddev_samp(x) END AS ss
  FROM cells WHERE split = 'train' GROUP BY ALL
),
floors AS (
  SELECT machine_id, greatest(coalesce(quantile_cont(ss, 0.1) FILTER (ss > 0), 0), 1e-3) AS floor FROM spread GROUP BY ALL
),
parts AS (
  SELECT f.machine_id, f.fault_id, c.pos, name, avg(abs(x - m) / greatest(ss, floor)) AS part
  FROM faults f JOIN cells c ON c.machine_id = f.machine_id AND c.split = 'test' AND c.seq BETWEEN start_seq AND end_seq
  JOIN spread s ON s.machine_id = f.machine_id AND s.pos = c.pos JOIN floors l ON l.machine_id = f.machine_id
  GROUP BY f.machine_id, f.fault_id, c.pos, name
),
top AS (
  SELECT machine_id, fault_id, name FROM parts WHERE part IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY machine_id, fault_id ORDER BY part DESC, pos) = 1
)
SELECT f.machine_id AS rig_id, f.fault_id::INT AS fault_id, start_seq, end_seq, count(g.seq) AS n_flagged,
       (epoch_us(min(r.datetime) FILTER (g.seq IS NOT NULL)) - epoch_us(min(r.datetime))) / 1e6 AS delay_s,
       any_value(t.name) AS top_sensor
FROM faults f JOIN log r ON r.machine_id = f.machine_id AND r.split = 'test' AND r.seq BETWEEN start_seq AND end_seq
LEFT JOIN flags g ON g.machine_id = r.machine_id AND g.seq = r.seq
LEFT JOIN top t ON t.machine_id = f.machine_id AND t.fault_id = f.fault_id
GROUP BY f.machine_id, f.fault_id, start_seq, end_seq
"""
