"""Plain SQL statements of what the card-payment jobs compute, for checking them against
an independent engine (DuckDB) over the same tables registered as views by name."""

from __future__ import annotations

COMPONENTS = [f"v{i}" for i in range(1, 29)]


def _each(template: str, sep: str = ", ") -> str:
    return sep.join(template.format(c=c) for c in COMPONENTS)


# stand-in score: mean over v1..v28 of squared z with the mean and population std of all rows
SCORED_CTE = f"""
stats AS (SELECT {_each("avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}")} FROM card_payments),
scored AS (
  SELECT txn_id, class::INT AS label,
         ({_each("coalesce(pow(({c} - m_{c}) / s_{c}, 2), 0)", " + ")})
         / nullif({_each("(({c} - m_{c}) IS NOT NULL)::INT", " + ")}, 0) AS score
  FROM card_payments, stats
),
flags AS (
  SELECT s.*, q.threshold, coalesce(s.score > q.threshold, false)::INT AS prediction
  FROM scored s, (SELECT quantile_cont(score, 0.95) AS threshold FROM scored) q
)"""

THRESHOLD_PERCENTILE_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_id, score, threshold, prediction FROM flags
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE}
SELECT count_if(label = 0 AND prediction = 0)::BIGINT AS tn, count_if(label = 0 AND prediction = 1)::BIGINT AS fp,
       count_if(label = 1 AND prediction = 0)::BIGINT AS fn, count_if(label = 1 AND prediction = 1)::BIGINT AS tp
FROM flags
"""

ROC_AUC_SQL = f"""
WITH {SCORED_CTE},
g AS (SELECT score, count_if(label = 1) AS p, count_if(label <> 1) AS n FROM scored
      WHERE score IS NOT NULL GROUP BY score),
c AS (SELECT *, sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp FROM g),
t AS (SELECT sum(p) AS pp, sum(n) AS nn, sum(n * (tp - p / 2.0)) AS roc, sum(p * tp / (tp + fp)) AS ap FROM c)
SELECT CASE WHEN pp > 0 AND nn > 0 THEN roc / (pp * nn) END AS roc_auc,
       CASE WHEN pp > 0 AND nn > 0 THEN ap / pp END AS pr_auc, pp::BIGINT AS n_pos, nn::BIGINT AS n_neg
FROM t
"""

TOP_ANOMALIES_SQL = f"""
WITH {SCORED_CTE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, txn_id)::INT AS rank, txn_id, score, label FROM scored)
WHERE rank <= 50
"""

THRESHOLD_STDDEV_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT avg(score) + 3 * stddev_pop(score) AS threshold FROM scored)
SELECT txn_id, score, threshold, coalesce(score > threshold, false)::INT AS prediction FROM scored, t
"""

THRESHOLD_VALUE_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_id, score, 3.0::DOUBLE AS threshold, coalesce(score > 3.0, false)::INT AS prediction FROM scored
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT unnest([95, 97, 99]) AS p,
             unnest(quantile_cont(score, [0.95, 0.97, 0.99])) AS threshold FROM scored WHERE score IS NOT NULL),
c AS (SELECT p, threshold, count_if(score > threshold) AS f, count_if(score > threshold AND label = 1) AS tp,
             count_if(score > threshold AND label <> 1) AS fp, count_if(NOT coalesce(score > threshold, false)
             AND label = 1) AS fn
      FROM scored, t GROUP BY p, threshold),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM c)
SELECT p::INT AS percentile, threshold, f::BIGINT AS n_flagged, pr AS precision, rc AS recall,
       coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) AS f1
FROM m
"""

CONFUSION_CTE = f"""{SCORED_CTE},
cm AS (SELECT count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 0 AND prediction = 1) AS fp,
              count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 1 AND prediction = 1) AS tp FROM flags),
cls AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
            coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
            tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS n
  FROM cm
),
cls2 AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0,
         coalesce((tp + tn) / nullif(n, 0), 0) AS acc
  FROM cls
)"""

DETECTION_METRICS_SQL = f"""
WITH {CONFUSION_CTE}
SELECT p1 AS precision, r1 AS recall, f1_1 AS f1, acc AS accuracy FROM cls2
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {CONFUSION_CTE}
SELECT '0' AS class_name, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM cls2
UNION ALL SELECT '1', p1, r1, f1_1, s1::BIGINT FROM cls2
UNION ALL SELECT 'accuracy', acc, acc, acc, n::BIGINT FROM cls2
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM cls2
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f1_0 * s0 + f1_1 * s1) / n,
                 n::BIGINT FROM cls2
"""

ANOMALY_RATE_SQL = f"""
WITH {SCORED_CTE}
SELECT count(*)::BIGINT AS n_rows, count_if(prediction = 1)::BIGINT AS n_flagged,
       count_if(prediction <> 1)::BIGINT AS n_unflagged, 100.0 * count_if(prediction = 1) / count(*) AS pct_flagged
FROM flags
"""

TAG_OUTCOMES_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_id, score, prediction, label,
       CASE WHEN label = 1 AND prediction = 1 THEN 'TP' WHEN label = 0 AND prediction = 1 THEN 'FP'
            WHEN label = 0 AND prediction = 0 THEN 'TN' WHEN label = 1 AND prediction = 0 THEN 'FN' END AS outcome
FROM flags
"""

OUTCOME_SCORE_STATS_SQL = f"""
WITH t AS ({TAG_OUTCOMES_SQL})
SELECT outcome, count(*)::BIGINT AS n, min(score) AS min_score, max(score) AS max_score
FROM t WHERE outcome IS NOT NULL GROUP BY outcome
"""

PRECISION_AT_N_SQL = f"""
WITH top AS ({TOP_ANOMALIES_SQL})
SELECT count(*)::INT AS n, count_if(label = 1)::BIGINT AS n_true, count_if(label = 1) / count(*) AS precision_at_n
FROM top
"""

COMPARE_MODELS_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT quantile_cont(score, 0.95) AS t_p95, avg(score) + 3 * stddev_pop(score) AS t_sd3 FROM scored),
long AS (
  SELECT m.model, s.label, coalesce(CASE m.model WHEN 'p95' THEN s.score > t.t_p95
                                                 WHEN 'stddev_3' THEN s.score > t.t_sd3
                                                 ELSE s.score > 3.0 END, false)::INT AS prediction
  FROM scored s, t, (VALUES ('p95'), ('stddev_3'), ('value_3')) m(model)
),
cm AS (SELECT model, count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 0 AND prediction = 1) AS fp,
              count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 1 AND prediction = 1) AS tp
       FROM long GROUP BY model),
c AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
             tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS n FROM cm),
d AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1,
             coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0 FROM c)
SELECT model, (tp + tn) / n AS accuracy, (p0 * s0 + p1 * s1) / n AS weighted_precision,
       (r0 * s0 + r1 * s1) / n AS weighted_recall, (f1_0 * s0 + f1_1 * s1) / n AS weighted_f1,
       p1 AS anomaly_precision, r1 AS anomaly_recall, f1_1 AS anomaly_f1
FROM d
"""

CLIP_SCORES_SQL = f"""
WITH {SCORED_CTE}
SELECT txn_id, score, greatest(least(score, 2.0), -2.0) AS clipped FROM scored
"""

BINARIZE_LABEL_SQL = """
SELECT txn_id, coalesce(class = 1, false)::INT AS label FROM card_payments
"""

NORMAL_ONLY_SQL = f"""
SELECT txn_id, {_each("{c}")}, amount FROM card_payments WHERE class = 0
"""

READ_FEATURE_TABLE_SQL = f"""
SELECT txn_id, {_each("{c}")}, amount, class::INT AS label FROM card_payments
"""


def _histogram(values_sql: str, group: str, bins: int, density: bool) -> str:
    """Equal-width bins over each group's own range; edges lo + i * step with the last
    edge the maximum; a value goes to the bin whose [lo, hi) holds it, the maximum to
    the last bin."""
    dens = ", c / (n * (hi - lo)) AS density" if density else ""
    return f"""
WITH v AS ({values_sql}),
rng AS (
  SELECT {group}, count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS glo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS ghi
  FROM v GROUP BY {group}
),
i0 AS (
  SELECT v.{group}, v.x, r.glo, r.ghi, (r.ghi - r.glo) / {float(bins)} AS step,
         least(floor((v.x - r.glo) * ({float(bins)} / (r.ghi - r.glo)))::BIGINT, {bins - 1}) AS i
  FROM v JOIN rng r USING ({group})
),
i1 AS (
  SELECT {group},
         CASE WHEN x < (CASE WHEN i >= {bins} THEN ghi ELSE glo + i * step END) THEN i - 1
              WHEN i <> {bins - 1} AND x >= (CASE WHEN i + 1 >= {bins} THEN ghi ELSE glo + (i + 1) * step END)
              THEN i + 1 ELSE i END AS i
  FROM i0
),
counts AS (SELECT {group}, i + 1 AS bin, count(*) AS c FROM i1 GROUP BY ALL),
grid AS (
  SELECT r.{group}, r.n, b.bin,
         r.glo + (b.bin - 1) * ((r.ghi - r.glo) / {float(bins)}) AS lo,
         CASE WHEN b.bin >= {bins} THEN r.ghi ELSE r.glo + b.bin * ((r.ghi - r.glo) / {float(bins)}) END AS hi
  FROM rng r, range(1, {bins + 1}) b(bin)
)
SELECT g.{group}, g.bin::INT AS bin, g.lo, g.hi, c::BIGINT AS count{dens}
FROM (SELECT g.*, coalesce(counts.c, 0) AS c FROM grid g LEFT JOIN counts USING ({group}, bin)) g
"""


FEATURE_HISTOGRAM_SQL = _histogram(
    "SELECT class::INT AS label, amount AS x FROM card_payments WHERE amount IS NOT NULL AND NOT (isnan(amount) OR lower(amount::VARCHAR) LIKE '%nan%')",
    "label", 30, False)

SCORE_HISTOGRAM_SQL = _histogram(
    f"""WITH {SCORED_CTE}, t AS ({TAG_OUTCOMES_SQL.replace(f"WITH {SCORED_CTE}", "")})
    SELECT 'ALL' AS outcome, score AS x FROM t WHERE score IS NOT NULL
    UNION ALL SELECT outcome, score FROM t WHERE outcome IS NOT NULL AND score IS NOT NULL""",
    "outcome", 30, True)
