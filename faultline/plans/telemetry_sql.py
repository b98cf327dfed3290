"""Plain SQL statements of what the telemetry jobs compute, for checking them against an
independent engine (DuckDB) over the same tables registered as views by name.

Each statement is built from one template over the 38 channel columns.
"""

from __future__ import annotations

N_CHANNELS = 38
CHANNELS = [f"channel_{i}" for i in range(N_CHANNELS)]


def _each(template: str, sep: str = ", ") -> str:
    return sep.join(template.format(c=c) for c in CHANNELS)


# one clean reading per (machine_id, ts): latest arrival, then highest reading_id. NaN is
# also recognised by its text, because DuckDB's isnan() and comparisons miss some NaN
# encodings read from Parquet
CLEAN_CTE = f"""
clean_raw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS _rn
    FROM machine_telemetry WHERE split IN ('train', 'test')) WHERE _rn = 1
),
clean AS (
  SELECT machine_id, split,
         (row_number() OVER (PARTITION BY machine_id, split ORDER BY ts) - 1)::BIGINT AS seq,
         ts, reading_id, {_each("CASE WHEN (isnan({c}) OR lower({c}::VARCHAR) LIKE '%nan%') THEN NULL ELSE {c} END AS {c}")}, ingested_at
  FROM clean_raw
)"""

INGEST_TELEMETRY_SQL = f"""
WITH {CLEAN_CTE}
SELECT machine_id, split, seq, ts, reading_id, {_each("{c}")},
       ({_each("({c} IS NULL)::INT", " + ")})::INT AS n_missing, ingested_at
FROM clean
"""

# stand-in score: mean of squared z over non-null channels, z from train mean and population std
SCORED_CTE = f"""{CLEAN_CTE},
stats AS (
  SELECT machine_id, {_each("avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}")}
  FROM clean WHERE split = 'train' GROUP BY machine_id
),
scored AS (
  SELECT t.machine_id, t.seq, t.ts,
         ({_each("coalesce(pow((t.{c} - m_{c}) / coalesce(s_{c}, 1), 2), 0)", " + ")})
         / nullif({_each("((t.{c} - m_{c}) IS NOT NULL)::INT", " + ")}, 0) AS score
  FROM clean t LEFT JOIN stats USING (machine_id) WHERE t.split = 'test'
),
flags AS (
  SELECT s.*, (s.score > q.threshold)::INT AS prediction
  FROM scored s LEFT JOIN (SELECT machine_id, quantile_cont(score, 0.95) AS threshold FROM scored
                           WHERE score IS NOT NULL GROUP BY machine_id) q USING (machine_id)
)"""

FLAGGED_ROWS_SQL = f"""
WITH {SCORED_CTE}
SELECT machine_id, seq, score FROM flags WHERE prediction = 1
"""

ANOMALY_SEGMENTS_SQL = f"""
WITH {SCORED_CTE},
runs AS (
  SELECT machine_id, seq, seq - row_number() OVER (PARTITION BY machine_id ORDER BY seq) AS island
  FROM flags WHERE prediction = 1
),
segs AS (SELECT machine_id, min(seq) AS start_seq, max(seq) AS end_seq FROM runs GROUP BY machine_id, island)
SELECT machine_id, (row_number() OVER (PARTITION BY machine_id ORDER BY start_seq) - 1)::INT AS segment_id,
       start_seq, end_seq, (end_seq - start_seq + 1)::BIGINT AS n_rows
FROM segs
"""

CORRECTIONS_LOG_SQL = f"""
WITH versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id, ts, reading_id ORDER BY ingested_at) AS _c
    FROM machine_telemetry) WHERE _c = 1
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, ts ORDER BY ingested_at, reading_id) AS _first,
            row_number() OVER (PARTITION BY machine_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS _last,
            count(*) OVER (PARTITION BY machine_id, ts) AS n_versions
  FROM versions
),
f AS (SELECT * FROM ordered WHERE _first = 1 AND n_versions >= 2),
l AS (SELECT * FROM ordered WHERE _last = 1 AND n_versions >= 2)
SELECT f.machine_id, f.ts, f.n_versions::BIGINT AS n_versions, f.reading_id AS first_reading_id,
       l.reading_id AS final_reading_id,
       greatest({_each("CASE WHEN (isnan(f.{c}) OR lower(f.{c}::VARCHAR) LIKE '%nan%') OR (isnan(l.{c}) OR lower(l.{c}::VARCHAR) LIKE '%nan%') THEN NULL ELSE abs(l.{c} - f.{c}) END")})
         AS max_abs_change
FROM f JOIN l USING (machine_id, ts)
"""

REFERENCE_PROFILE_SQL = f"""
WITH {CLEAN_CTE},
long AS (
  SELECT machine_id, feature, value FROM (SELECT machine_id, {_each("{c}")} FROM clean WHERE split = 'train')
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_each("{c}")}))
),
raw AS (
  SELECT machine_id, feature, avg(value) AS mean,
         CASE WHEN count(value) < 2 OR min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS sstd
  FROM long GROUP BY machine_id, feature
),
fl AS (
  SELECT machine_id, coalesce(greatest(quantile_cont(sstd, 0.1) FILTER (WHERE sstd > 0), 0.001), 0.001) AS floor
  FROM raw GROUP BY machine_id
)
SELECT machine_id, feature, mean, greatest(coalesce(sstd, 0), floor) AS std FROM raw JOIN fl USING (machine_id)
"""

PARSE_INCIDENT_NOTES_SQL = """
WITH t AS (SELECT note_id, machine_id, trim(line) AS l FROM incident_notes),
v AS (
  SELECT note_id, machine_id, l FROM t
  WHERE l IS NOT NULL AND l <> '' AND NOT starts_with(l, '#')
    AND regexp_full_match(l, '[0-9]+-[0-9]+:\\s*[0-9]+\\s*(,\\s*[0-9]+\\s*)*')
),
p AS (
  SELECT note_id, machine_id,
         TRY_CAST(split_part(split_part(l, ':', 1), '-', 1) AS BIGINT) AS start_seq,
         TRY_CAST(split_part(split_part(l, ':', 1), '-', 2) AS BIGINT) AS end_seq,
         list_transform(string_split(split_part(l, ':', 2), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)) AS items
  FROM v
)
SELECT note_id, machine_id, start_seq, end_seq,
       list_distinct_ordered AS channels
FROM (
  SELECT *, list_transform(list_filter(list_transform(items, lambda x, i: {'x': x, 'i': i}),
                                       lambda s: list_position(items, s.x) = s.i),
                           lambda s: 'channel_' || (s.x - 1)::VARCHAR) AS list_distinct_ordered
  FROM p)
WHERE start_seq IS NOT NULL AND end_seq IS NOT NULL AND start_seq <= end_seq
  AND NOT list_bool_or(list_transform(items, lambda x: x IS NULL OR x < 1))
"""

# labels: trimmed text read as a number, 1 or 0, anything else null; copies collapse
LABELS_CTE = """
labels AS (
  SELECT machine_id, ts, max(CASE TRY_CAST(trim(label_raw) AS DOUBLE) WHEN 1 THEN 1 WHEN 0 THEN 0 END)::INT AS label
  FROM telemetry_labels GROUP BY machine_id, ts
)"""

LONG_TRAIN_CTE = f"""
long_train AS (
  SELECT machine_id, feature, value FROM (SELECT machine_id, {_each("{c}")} FROM clean WHERE split = 'train')
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_each("{c}")}))
)"""

SCALER_FIT_SQL = f"""
WITH {CLEAN_CTE}, {LONG_TRAIN_CTE}
SELECT machine_id, feature, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS scale,
       count(value)::BIGINT AS n
FROM long_train GROUP BY machine_id, feature
"""

SCALER_TRANSFORM_SQL = f"""
WITH {SCORED_CTE}
SELECT c.machine_id, c.split, c.seq, {_each("(c.{c} - m_{c}) / s_{c} AS {c}")}
FROM clean c LEFT JOIN stats USING (machine_id)
"""

FEATURE_VALIDATION_SQL = f"""
WITH {CLEAN_CTE}, {LONG_TRAIN_CTE},
const AS (
  SELECT machine_id, list(feature ORDER BY TRY_CAST(substr(feature, 9) AS INT)) FILTER (WHERE c) AS chans
  FROM (SELECT machine_id, feature, (count(value) = 0 OR min(value) = max(value)) AS c
        FROM long_train GROUP BY machine_id, feature) GROUP BY machine_id
),
counts AS (
  SELECT machine_id, count_if(split = 'train')::BIGINT AS n_train, count_if(split = 'test')::BIGINT AS n_test,
         count_if(split = 'test' AND ({_each("{c} IS NULL", " OR ")}))::BIGINT AS n_test_null_rows
  FROM clean GROUP BY machine_id
)
SELECT machine_id, n_train, n_test, n_test_null_rows, coalesce(chans, []::VARCHAR[]) AS constant_channels
FROM counts LEFT JOIN const USING (machine_id)
"""

TELEMETRY_DATASET_SUMMARY_SQL = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}
SELECT machine_id, 38 AS n_features, count_if(split = 'train')::BIGINT AS n_train,
       count_if(split = 'test')::BIGINT AS n_test, count_if(split = 'test' AND label = 1)::BIGINT AS n_anomalies,
       count_if(split = 'test' AND label IS NULL)::BIGINT AS n_unlabelled
FROM clean LEFT JOIN labels USING (machine_id, ts) GROUP BY machine_id
"""

ATTACH_TELEMETRY_LABELS_SQL = f"""
WITH {CLEAN_CTE}, {LABELS_CTE}
SELECT machine_id, seq, ts, label FROM clean LEFT JOIN labels USING (machine_id, ts) WHERE split = 'test'
"""

SCORE_TIMELINE_SQL = f"""
WITH {SCORED_CTE}, {LABELS_CTE}
SELECT machine_id, seq, score, prediction, label,
       CASE WHEN prediction = 1 AND label = 1 THEN 'both' WHEN prediction = 1 THEN 'predicted'
            WHEN label = 1 THEN 'true' END AS marker
FROM flags LEFT JOIN labels USING (machine_id, ts)
"""

FLOOR_PROFILE_CTE = """
raw_prof AS (
  SELECT machine_id, feature, avg(value) AS mean,
         CASE WHEN count(value) < 2 OR min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS sstd
  FROM long_train GROUP BY machine_id, feature
),
prof AS (
  SELECT r.machine_id, r.feature, r.mean, greatest(coalesce(r.sstd, 0), f.floor) AS std
  FROM raw_prof r JOIN (
    SELECT machine_id, coalesce(greatest(quantile_cont(sstd, 0.1) FILTER (WHERE sstd > 0), 0.001), 0.001) AS floor
    FROM raw_prof GROUP BY machine_id) f USING (machine_id)
)"""

CONTRIB_CTE = f"""
long_test AS (
  SELECT machine_id, seq, feature, value FROM (SELECT machine_id, seq, {_each("{c}")} FROM clean WHERE split = 'test')
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_each("{c}")}))
),
contrib AS (
  SELECT t.machine_id, t.seq, t.feature, TRY_CAST(substr(t.feature, 9) AS INT) AS pos,
         abs(t.value - p.mean) / p.std AS contribution
  FROM long_test t JOIN prof p USING (machine_id, feature)
)"""

FEATURE_CONTRIBUTIONS_SQL = f"""
WITH {CLEAN_CTE}, {LONG_TRAIN_CTE}, {FLOOR_PROFILE_CTE}, {CONTRIB_CTE}
SELECT machine_id, seq, feature, contribution FROM contrib
"""

# root causes of the rows that a ``flags`` relation (machine_id, seq, prediction) marks
RCA_TAIL_CTE = f"""{LONG_TRAIN_CTE}, {FLOOR_PROFILE_CTE}, {CONTRIB_CTE},
runs AS (
  SELECT machine_id, seq, seq - row_number() OVER (PARTITION BY machine_id ORDER BY seq) AS island
  FROM flags WHERE prediction = 1
),
segs AS (
  SELECT machine_id, island, start_seq, end_seq,
         (row_number() OVER (PARTITION BY machine_id ORDER BY start_seq) - 1)::INT AS segment_id
  FROM (SELECT machine_id, island, min(seq) AS start_seq, max(seq) AS end_seq FROM runs GROUP BY machine_id, island)
),
seg_means AS (
  SELECT s.machine_id, s.segment_id, s.start_seq, s.end_seq, c.feature, c.pos, avg(c.contribution) AS score
  FROM runs r JOIN segs s USING (machine_id, island) JOIN contrib c ON c.machine_id = r.machine_id AND c.seq = r.seq
  GROUP BY ALL
),
seg_causes AS (
  SELECT * FROM (
    SELECT machine_id, segment_id, start_seq, end_seq,
           row_number() OVER (PARTITION BY machine_id, segment_id ORDER BY score DESC NULLS LAST, pos)::INT AS rank,
           feature, score AS contribution_score
    FROM seg_means) WHERE rank <= 5
),
incidents AS ({PARSE_INCIDENT_NOTES_SQL}),
tops AS (
  SELECT machine_id, segment_id, start_seq, end_seq, list(feature ORDER BY rank) AS feats
  FROM seg_causes GROUP BY ALL
),
matched AS (
  SELECT i.note_id, min(t.segment_id) AS segment_id
  FROM incidents i JOIN tops t ON t.machine_id = i.machine_id AND t.start_seq <= i.end_seq AND t.end_seq >= i.start_seq
  GROUP BY i.note_id
),
matches AS (
  SELECT i.note_id, i.machine_id, i.start_seq, i.end_seq, i.channels AS ground_truth_channels,
         m.segment_id AS matched_segment_id, coalesce(t.feats, []::VARCHAR[]) AS predicted_top_features,
         coalesce(list_has_any(t.feats, i.channels), false) AS hit_at_k
  FROM incidents i LEFT JOIN matched m USING (note_id)
  LEFT JOIN tops t ON t.machine_id = i.machine_id AND t.segment_id = m.segment_id
)"""

RCA_CTE = f"""{SCORED_CTE}, {RCA_TAIL_CTE}"""

ROOT_CAUSES_GLOBAL_SQL = f"""
WITH {RCA_CTE},
means AS (
  SELECT c.machine_id, c.feature, c.pos, avg(c.contribution) AS score
  FROM flags f JOIN contrib c USING (machine_id, seq) WHERE f.prediction = 1 GROUP BY ALL
),
ranked AS (
  SELECT machine_id, row_number() OVER (PARTITION BY machine_id ORDER BY score DESC NULLS LAST, pos)::INT AS rank,
         feature, score AS contribution_score FROM means
)
SELECT * FROM ranked WHERE rank <= 5
UNION ALL
SELECT DISTINCT machine_id, 1, 'none', 0.0 FROM flags WHERE machine_id NOT IN (SELECT machine_id FROM means)
"""

ROOT_CAUSES_BY_SEGMENT_SQL = f"""
WITH {RCA_CTE}
SELECT machine_id, segment_id, start_seq, end_seq, rank, feature, contribution_score FROM seg_causes
"""

MATCH_INCIDENTS_SQL = f"""
WITH {RCA_CTE}
SELECT * FROM matches
"""

RCA_HIT_RATE_SQL = f"""
WITH {RCA_CTE}
SELECT CASE WHEN count(*) > 0 THEN count_if(hit_at_k) / count(*) END AS hit_rate,
       count(*)::BIGINT AS n_incidents, count(matched_segment_id)::BIGINT AS n_matched
FROM matches
"""

DESCRIBE_FEATURES_SQL = f"""
WITH {CLEAN_CTE}, {LONG_TRAIN_CTE}
SELECT machine_id, feature, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long_train GROUP BY machine_id, feature
"""

POPULATION_STABILITY_SQL = f"""
WITH {CLEAN_CTE},
long AS (
  SELECT machine_id, split, feature, value FROM (SELECT machine_id, split, {_each("{c}")} FROM clean)
  UNPIVOT (value FOR feature IN ({_each("{c}")}))
),
ranked AS (
  SELECT machine_id, feature, value, row_number() OVER (PARTITION BY machine_id, feature ORDER BY value) - 1 AS r,
         count(*) OVER (PARTITION BY machine_id, feature) AS n
  FROM long WHERE split = 'train'
),
-- percentile q at position q (n - 1), interpolated as lo + (pos - floor(pos)) (hi - lo), so equal
-- neighbours give exactly their value
positions AS (
  SELECT machine_id, feature, q, q * (n - 1) AS p
  FROM (SELECT DISTINCT machine_id, feature, n FROM ranked),
       (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]::DOUBLE[]) AS q)
),
edges AS (
  SELECT p.machine_id, p.feature,
         list(CASE WHEN p.p = floor(p.p) THEN lo.value ELSE lo.value + (p.p - floor(p.p)) * (hi.value - lo.value) END
              ORDER BY p.q) AS e
  FROM positions p
  JOIN ranked lo ON lo.machine_id = p.machine_id AND lo.feature = p.feature AND lo.r = floor(p.p)
  JOIN ranked hi ON hi.machine_id = p.machine_id AND hi.feature = p.feature AND hi.r = ceil(p.p)
  GROUP BY p.machine_id, p.feature
),
binned AS (
  SELECT l.machine_id, l.feature, l.split,
         CASE WHEN l.value >= e[1] AND l.value <= e[11]
              THEN least(len(list_filter(e, lambda x: x <= l.value)), 10) END AS b
  FROM long l LEFT JOIN edges USING (machine_id, feature)
),
totals AS (
  SELECT machine_id, feature, count_if(split = 'train') AS ne, count_if(split = 'test') AS na,
         count_if(split = 'test' AND b IS NULL) AS nout
  FROM binned GROUP BY machine_id, feature
),
bins AS (
  SELECT t.machine_id, t.feature, g.b,
         count_if(x.split = 'train' AND x.b = g.b) AS ce, count_if(x.split = 'test' AND x.b = g.b) AS ca
  FROM totals t CROSS JOIN range(1, 11) g(b)
  LEFT JOIN binned x ON x.machine_id = t.machine_id AND x.feature = t.feature AND x.b = g.b
  GROUP BY ALL
),
shares AS (
  SELECT b.machine_id, b.feature,
         CASE WHEN ce / ne = 0 THEN 0.0001 ELSE ce / ne END AS e,
         CASE WHEN ca / na = 0 THEN 0.0001 ELSE ca / na END AS a
  FROM bins b JOIN totals t USING (machine_id, feature) WHERE ne > 0 AND na > 0
)
SELECT t.machine_id, t.feature, s.psi, CASE WHEN t.na > 0 THEN t.nout / t.na END AS out_of_range_share
FROM totals t LEFT JOIN (SELECT machine_id, feature, sum((e - a) * ln(e / a)) AS psi FROM shares GROUP BY ALL) s
USING (machine_id, feature)
"""

UNFLOORED_CTE = f"""
raw_stats AS (
  SELECT machine_id, feature, avg(value) AS mean,
         CASE WHEN count(value) < 2 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS sstd
  FROM long_train GROUP BY machine_id, feature
),
flag_long AS (
  SELECT machine_id, seq, feature, value, TRY_CAST(substr(feature, 9) AS INT) AS pos FROM (
    SELECT c.machine_id, c.seq, {_each("c.{c}")} FROM clean c JOIN flags f USING (machine_id, seq)
    WHERE c.split = 'test' AND f.prediction = 1)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_each("{c}")}))
),
z AS (
  SELECT f.machine_id, f.seq, f.feature, f.pos, f.value, r.sstd,
         CASE WHEN r.sstd = 0 THEN NULL ELSE (f.value - r.mean) / r.sstd END AS z
  FROM flag_long f LEFT JOIN raw_stats r USING (machine_id, feature)
)"""

DEVIATION_EXCEEDANCES_SQL = f"""
WITH {SCORED_CTE}, {LABELS_CTE}, {LONG_TRAIN_CTE}, {UNFLOORED_CTE},
tp AS (SELECT f.machine_id, f.seq FROM flags f JOIN labels l USING (machine_id, ts)
       WHERE f.prediction = 1 AND l.label = 1)
SELECT z.machine_id, z.seq, lv.level::INT AS level, count_if(abs(z.z) >= lv.level)::BIGINT AS n_cells,
       max(abs(z.z)) AS max_abs_z
FROM z JOIN tp USING (machine_id, seq) CROSS JOIN (VALUES (3), (5), (10)) lv(level)
GROUP BY z.machine_id, z.seq, lv.level
"""

DOMINANT_FEATURE_SQL = f"""
WITH {SCORED_CTE}, {LONG_TRAIN_CTE}, {UNFLOORED_CTE},
d AS (
  SELECT machine_id, seq, feature, pos, CASE WHEN sstd = 0 THEN 0.0 ELSE abs(z) END AS az
  FROM z WHERE value IS NOT NULL AND (sstd = 0 OR z IS NOT NULL)
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, seq ORDER BY az DESC, pos) AS r FROM d)
  WHERE r = 1
)
SELECT f.machine_id, f.seq, b.feature, b.az AS abs_z
FROM flags f LEFT JOIN best b USING (machine_id, seq) WHERE f.prediction = 1
"""

DOMINANT_FEATURE_COUNTS_SQL = f"""
WITH dom AS ({DOMINANT_FEATURE_SQL})
SELECT machine_id, feature, count(*)::BIGINT AS n FROM dom WHERE feature IS NOT NULL GROUP BY ALL
"""

INFERENCE_BASELINE_SQL = f"""
WITH {CLEAN_CTE},
stats AS (
  SELECT machine_id, {_each("avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}")}
  FROM clean WHERE split = 'test' GROUP BY machine_id
),
scored AS (
  SELECT t.machine_id, ({_each("coalesce(pow((t.{c} - m_{c}) / coalesce(s_{c}, 1), 2), 0)", " + ")})
         / nullif({_each("((t.{c} - m_{c}) IS NOT NULL)::INT", " + ")}, 0) AS score
  FROM clean t LEFT JOIN stats USING (machine_id) WHERE t.split = 'test'
),
q AS (SELECT machine_id, quantile_cont(score, 0.95) AS t FROM scored WHERE score IS NOT NULL GROUP BY machine_id),
c AS (SELECT machine_id, count(*) AS n, count_if(NOT coalesce(score > t, false)) AS m
      FROM scored LEFT JOIN q USING (machine_id) GROUP BY machine_id)
SELECT machine_id, CASE WHEN m >= greatest(10, floor(0.1 * n)) THEN 'predicted_normal' ELSE 'all_rows' END AS baseline,
       (CASE WHEN m >= greatest(10, floor(0.1 * n)) THEN m ELSE n END)::BIGINT AS n_rows
FROM c
"""


GROUND_TRUTH_AUDIT_SQL = f"""
WITH r AS (SELECT * FROM ({ATTACH_TELEMETRY_LABELS_SQL})),
i AS (SELECT * FROM ({PARSE_INCIDENT_NOTES_SQL})),
c AS (SELECT *, EXISTS (SELECT 1 FROM i WHERE i.machine_id = r.machine_id AND r.seq BETWEEN start_seq AND end_seq) AS hit
      FROM r),
m AS (SELECT machine_id FROM r UNION SELECT machine_id FROM i)
SELECT machine_id,
  (SELECT count(*) FROM i WHERE i.machine_id = m.machine_id),
  (SELECT count(*) FROM i WHERE i.machine_id = m.machine_id
     AND end_seq > coalesce((SELECT max(seq) FROM r WHERE r.machine_id = m.machine_id), -1)),
  (SELECT count(*) FROM c WHERE c.machine_id = m.machine_id AND label = 1),
  (SELECT count(*) FROM c WHERE c.machine_id = m.machine_id AND label = 1 AND hit),
  (SELECT count(*) FROM c WHERE c.machine_id = m.machine_id AND label = 0 AND hit),
  (SELECT count(*) FROM c WHERE c.machine_id = m.machine_id AND label IS NULL AND hit)
FROM m
"""
