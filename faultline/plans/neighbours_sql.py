"""Plain SQL statements of the neighbour-based jobs (k nearest neighbours and local
outlier factor), by brute force over all pairs within a machine, for checking the
blocked Spark jobs against an independent engine (DuckDB) on small tables."""

from __future__ import annotations

from faultline.plans.telemetry_sql import CHANNELS, CLEAN_CTE, LABELS_CTE, RCA_TAIL_CTE, _each


def _scaled(stats_rows: str) -> str:
    """Complete readings (no null channel) as scaled vectors, with the machine's mean and
    population std (1 when 0) taken over ``stats_rows``."""
    return f"""
complete AS (SELECT * FROM clean WHERE {_each("{c} IS NOT NULL", " AND ")}),
stats AS (
  SELECT machine_id, {_each("avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}")}
  FROM {stats_rows} WHERE split = 'train' GROUP BY machine_id
),
scaled AS (
  SELECT c.machine_id, c.split, c.seq, c.ts, [{_each("(c.{c} - m_{c}) / s_{c}")}]::DOUBLE[] AS v
  FROM complete c JOIN stats USING (machine_id)
),
tr AS (SELECT * FROM scaled WHERE split = 'train'),
te AS (SELECT * FROM scaled WHERE split = 'test')"""


def _lof(k: int, scaled: str) -> str:
    """Training neighbours, k-distance, density and factor; test scores with the same k."""
    return f"""{scaled},
kk AS (SELECT machine_id, greatest(1, least({k}, count(*) - 1)) AS k FROM tr GROUP BY machine_id),
fitnb AS (
  SELECT * FROM (
    SELECT p.machine_id, p.seq, o.seq AS nb, list_distance(p.v, o.v) AS d,
           row_number() OVER (PARTITION BY p.machine_id, p.seq ORDER BY list_distance(p.v, o.v), o.seq) AS rank
    FROM tr p JOIN tr o ON o.machine_id = p.machine_id AND o.seq <> p.seq)
  JOIN kk USING (machine_id) WHERE rank <= k
),
kd AS (SELECT machine_id, seq, max(d) AS k_distance FROM fitnb GROUP BY machine_id, seq),
lrd AS (
  SELECT f.machine_id, f.seq, 1 / (avg(greatest(f.d, kd.k_distance)) + 1e-10) AS lrd
  FROM fitnb f JOIN kd ON kd.machine_id = f.machine_id AND kd.seq = f.nb GROUP BY f.machine_id, f.seq
),
model AS (
  SELECT f.machine_id, f.seq, any_value(kd.k_distance) AS k_distance, any_value(l.lrd) AS lrd,
         avg(l2.lrd) / any_value(l.lrd) AS lof
  FROM fitnb f JOIN kd USING (machine_id, seq) JOIN lrd l USING (machine_id, seq)
  JOIN lrd l2 ON l2.machine_id = f.machine_id AND l2.seq = f.nb
  GROUP BY f.machine_id, f.seq
),
testnb AS (
  SELECT * FROM (
    SELECT q.machine_id, q.seq, o.seq AS nb, list_distance(q.v, o.v) AS d,
           row_number() OVER (PARTITION BY q.machine_id, q.seq ORDER BY list_distance(q.v, o.v), o.seq) AS rank
    FROM te q JOIN tr o USING (machine_id))
  JOIN kk USING (machine_id) WHERE rank <= k
),
scores AS (
  SELECT t.machine_id, t.seq, avg(m.lrd) * (avg(greatest(t.d, m.k_distance)) + 1e-10) AS anomaly_score
  FROM testnb t JOIN model m ON m.machine_id = t.machine_id AND m.seq = t.nb GROUP BY t.machine_id, t.seq
)"""


KNN_JOIN_SQL = f"""
WITH {CLEAN_CTE}, {_scaled("clean")}
SELECT * FROM (
  SELECT q.machine_id, q.seq,
         row_number() OVER (PARTITION BY q.machine_id, q.seq ORDER BY list_distance(q.v, r.v), r.seq)::INT AS rank,
         r.seq AS neighbor_seq, list_distance(q.v, r.v) AS distance
  FROM te q JOIN tr r USING (machine_id))
WHERE rank <= 20
"""

LOF_FIT_SQL = f"""
WITH {CLEAN_CTE}, {_lof(35, _scaled("clean"))}
SELECT machine_id, seq, k_distance, lrd, lof FROM model
"""

ORIENT_SCORES_SQL = f"""
WITH {CLEAN_CTE}, {_lof(35, _scaled("clean"))}
SELECT machine_id, seq, -lof AS raw_score, lof AS anomaly_score FROM model
"""

LOF_DETECTOR_RUN_SQL = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}, {_lof(35, _scaled("complete"))}
SELECT s.machine_id, s.seq, s.anomaly_score, (s.anomaly_score > 1.5)::INT AS prediction, l.label
FROM scores s JOIN te USING (machine_id, seq) LEFT JOIN labels l ON l.machine_id = s.machine_id AND l.ts = te.ts
"""

LOF_CONTAMINATION_PREDICT_SQL = f"""
WITH {CLEAN_CTE}, {_lof(20, _scaled("clean"))},
cut AS (SELECT machine_id, quantile_cont(lof, 0.99) AS cutoff FROM model GROUP BY machine_id)
SELECT s.machine_id, s.seq, s.anomaly_score, c.cutoff, coalesce(s.anomaly_score > c.cutoff, false)::INT AS prediction
FROM scores s LEFT JOIN cut c USING (machine_id)
"""

LOF_BENCHMARK_GRID_SQL = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}, {_lof(35, _scaled("complete"))},
s AS (SELECT s.*, l.label FROM scores s JOIN te USING (machine_id, seq)
      LEFT JOIN labels l ON l.machine_id = s.machine_id AND l.ts = te.ts),
th AS (
  SELECT machine_id, 0 AS position, 'default' AS rule, NULL::DOUBLE AS t FROM s GROUP BY machine_id
  UNION ALL SELECT machine_id, 1, 'percentile_95', quantile_cont(anomaly_score, 0.95) FROM s GROUP BY machine_id
  UNION ALL SELECT machine_id, 2, 'percentile_97', quantile_cont(anomaly_score, 0.97) FROM s GROUP BY machine_id
  UNION ALL SELECT machine_id, 3, 'stddev_3', avg(anomaly_score) + 3 * stddev_pop(anomaly_score) FROM s
            GROUP BY machine_id
),
cm AS (
  SELECT th.machine_id, th.position, th.rule, th.t,
         count_if(s.label = 1 AND s.anomaly_score > coalesce(th.t, 1.5)) AS tp,
         count_if(s.label = 0 AND s.anomaly_score > coalesce(th.t, 1.5)) AS fp,
         count_if(s.label = 1 AND NOT s.anomaly_score > coalesce(th.t, 1.5)) AS fn
  FROM th JOIN s USING (machine_id) WHERE s.label IS NOT NULL GROUP BY ALL
),
g AS (SELECT machine_id, anomaly_score, count_if(label = 1) AS p, count_if(label <> 1) AS n FROM s
      WHERE label IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS ctp, sum(n) OVER w AS cfp FROM g
      WINDOW w AS (PARTITION BY machine_id ORDER BY anomaly_score DESC)),
auc AS (SELECT machine_id, CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (ctp - p / 2.0)) / (sum(p) * sum(n)) END
               AS roc_auc,
               CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * ctp / (ctp + cfp)) / sum(p) END AS pr_auc
        FROM c GROUP BY machine_id),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM cm)
SELECT m.machine_id, m.position::INT AS position, 'lof__' || m.rule AS run_id, m.t AS threshold_value,
       m.pr AS precision, m.rc AS recall, coalesce(2 * m.pr * m.rc / nullif(m.pr + m.rc, 0), 0) AS f1,
       a.roc_auc, a.pr_auc
FROM m LEFT JOIN auc a USING (machine_id)
"""


LOF_INCIDENT_RCA_SQL = f"""
WITH {CLEAN_CTE}, {_lof(35, _scaled("complete"))},
flags AS (SELECT machine_id, seq, (anomaly_score > 1.5)::INT AS prediction FROM scores),
{RCA_TAIL_CTE}
SELECT machine_id, note_id, start_seq, end_seq, matched_segment_id, predicted_top_features, hit_at_k FROM matches
"""

NEIGHBOR_SWEEP_SQL = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}, {_scaled("clean")},
ks AS (SELECT machine_id, kp, greatest(1, least(kp, count(*) - 1)) AS k
       FROM tr, (VALUES (10), (20), (50)) v(kp) GROUP BY machine_id, kp),
fitpairs AS (
  SELECT p.machine_id, p.seq, o.seq AS nb, list_distance(p.v, o.v) AS d,
         row_number() OVER (PARTITION BY p.machine_id, p.seq ORDER BY list_distance(p.v, o.v), o.seq) AS rank
  FROM tr p JOIN tr o ON o.machine_id = p.machine_id AND o.seq <> p.seq
),
fitnb AS (SELECT f.*, ks.kp FROM fitpairs f JOIN ks USING (machine_id) WHERE f.rank <= ks.k),
kd AS (SELECT machine_id, kp, seq, max(d) AS k_distance FROM fitnb GROUP BY ALL),
lrd AS (
  SELECT f.machine_id, f.kp, f.seq, 1 / (avg(greatest(f.d, kd.k_distance)) + 1e-10) AS lrd
  FROM fitnb f JOIN kd ON kd.machine_id = f.machine_id AND kd.kp = f.kp AND kd.seq = f.nb GROUP BY ALL
),
model AS (
  SELECT f.machine_id, f.kp, f.seq, any_value(kd.k_distance) AS k_distance, any_value(l.lrd) AS lrd,
         avg(l2.lrd) / any_value(l.lrd) AS lof
  FROM fitnb f JOIN kd USING (machine_id, kp, seq) JOIN lrd l USING (machine_id, kp, seq)
  JOIN lrd l2 ON l2.machine_id = f.machine_id AND l2.kp = f.kp AND l2.seq = f.nb
  GROUP BY f.machine_id, f.kp, f.seq
),
testpairs AS (
  SELECT q.machine_id, q.seq, q.ts, o.seq AS nb, list_distance(q.v, o.v) AS d,
         row_number() OVER (PARTITION BY q.machine_id, q.seq ORDER BY list_distance(q.v, o.v), o.seq) AS rank
  FROM te q JOIN tr o USING (machine_id)
),
testnb AS (SELECT t.*, ks.kp FROM testpairs t JOIN ks USING (machine_id) WHERE t.rank <= ks.k),
scores AS (
  SELECT t.machine_id, t.kp, t.seq, any_value(t.ts) AS ts,
         avg(m.lrd) * (avg(greatest(t.d, m.k_distance)) + 1e-10) AS s
  FROM testnb t JOIN model m ON m.machine_id = t.machine_id AND m.kp = t.kp AND m.seq = t.nb GROUP BY ALL
),
cut AS (SELECT machine_id, kp, quantile_cont(lof, 0.99) AS cutoff FROM model GROUP BY ALL),
lab AS (
  SELECT s.*, l.label, coalesce(s.s > c.cutoff, false) AS f
  FROM scores s JOIN cut c USING (machine_id, kp) JOIN labels l ON l.machine_id = s.machine_id AND l.ts = s.ts
  WHERE l.label IS NOT NULL
),
cm AS (SELECT machine_id, kp, count_if(f) AS nf, count_if(f AND label = 1) AS tp, count_if(f AND label <> 1) AS fp,
              count_if(NOT f AND label = 1) AS fn FROM lab GROUP BY ALL),
g AS (SELECT machine_id, kp, s, count_if(label = 1) AS p, count_if(label <> 1) AS n FROM lab GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS ctp FROM g WINDOW w AS (PARTITION BY machine_id, kp ORDER BY s DESC)),
auc AS (SELECT machine_id, kp,
               CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(n * (ctp - p / 2.0)) / (sum(p) * sum(n)) END AS roc_auc
        FROM c GROUP BY ALL),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM cm)
SELECT m.machine_id, m.kp::INT AS k, m.pr AS precision, m.rc AS recall,
       coalesce(2 * m.pr * m.rc / nullif(m.pr + m.rc, 0), 0) AS f1, a.roc_auc, m.nf::BIGINT AS n_flagged
FROM m LEFT JOIN auc a USING (machine_id, kp)
"""

CARD_FEATURES = [f"v{i}" for i in range(1, 29)] + ["amount"]
_CARD = ", ".join(CARD_FEATURES)

LOF_DATA_ONLY_SQL = f"""
WITH cards AS (
  SELECT * FROM card_payments WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT (isnan({c}) OR lower({c}::VARCHAR) LIKE '%nan%')" for c in CARD_FEATURES)}
),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in CARD_FEATURES)}
       FROM cards),
sc AS (SELECT txn_id, [{", ".join(f"({c} - m_{c}) / s_{c}" for c in CARD_FEATURES)}]::DOUBLE[] AS v FROM cards, st),
kk AS (SELECT greatest(1, least(35, count(*) - 1)) AS k FROM sc),
pairs AS (
  SELECT p.txn_id, o.txn_id AS nb, list_distance(p.v, o.v) AS d FROM sc p, sc o
),
fitnb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY d, nb) AS rank FROM pairs WHERE nb <> txn_id), kk
  WHERE rank <= k
),
kd AS (SELECT txn_id, max(d) AS k_distance FROM fitnb GROUP BY txn_id),
lrd AS (SELECT f.txn_id, 1 / (avg(greatest(f.d, kd.k_distance)) + 1e-10) AS lrd
        FROM fitnb f JOIN kd ON kd.txn_id = f.nb GROUP BY f.txn_id),
model AS (SELECT kd.txn_id, kd.k_distance, l.lrd FROM kd JOIN lrd l USING (txn_id)),
scorenb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY d, nb) AS rank FROM pairs), kk
  WHERE rank <= k
),
scores AS (
  SELECT s.txn_id, avg(m.lrd) * (avg(greatest(s.d, m.k_distance)) + 1e-10) AS anomaly_score
  FROM scorenb s JOIN model m ON m.txn_id = s.nb GROUP BY s.txn_id
)
SELECT txn_id, anomaly_score, (anomaly_score > 1.5)::INT AS prediction FROM scores
"""
