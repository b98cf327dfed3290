"""Contribution-based root-cause analysis.

A cell's contribution is ``abs(x - mean) / std`` against a reference profile of the
raw (unscaled) features. Per-group work stays in wide form: averages of the 38
contribution columns aggregate partially before any shuffle, and only the small
aggregated result is unpivoted and ranked.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators._util import join_on
from faultline.operators.ranking import dense_position

FLOOR_MIN = 1e-3


# ---------------------------------------------------------------- profile

def sample_std_or_zero(f: str) -> Column:
    """Sample std, 0 below two values or when min equals max (a constant feature)."""
    return F.when((F.count(f) < 2) | (F.min(f) == F.max(f)), F.lit(0.0)).otherwise(F.stddev_samp(f))


def _interpolated(sorted_arr: Column, q: float) -> Column:
    """Linear-interpolation percentile of a sorted, non-empty array column."""
    m = F.size(sorted_arr)
    pos = F.lit(q) * (m - 1)
    lo, hi = F.floor(pos).cast("int"), F.ceil(pos).cast("int")
    a, b = F.element_at(sorted_arr, lo + 1), F.element_at(sorted_arr, hi + 1)
    return F.when(pos == lo, a).otherwise(a + (pos - lo) * (b - a))


def reference_profile(train: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Wide profile per group: ``<f>__mean`` and floored ``<f>__std`` (see :func:`floored_profile`)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), sample_std_or_zero(f).alias(f"{f}__sstd")]
    return floored_profile(train.groupBy(*list(by)).agg(*aggs), features, by)


def floored_profile(raw: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """A profile from one row per group with ``<f>__mean`` and the sample std ``<f>__sstd``.

    floor = max(10th percentile of the group's positive stds, 1e-3), or 1e-3 when none
    is positive; each std is raised to at least the floor. The percentile runs over an
    array of at most len(features) values inside one row.
    """
    positives = F.sort_array(F.filter(F.array(*[F.col(f"{f}__sstd") for f in features]), lambda s: s > 0))
    floor = F.when(F.size(positives) > 0, F.greatest(_interpolated(positives, 0.1), F.lit(FLOOR_MIN))) \
             .otherwise(F.lit(FLOOR_MIN))
    with_floor = raw.withColumn("_floor", floor)
    cols = [F.col(c) for c in by]
    for f in features:
        cols += [F.col(f"{f}__mean"),
                 F.greatest(F.coalesce(F.col(f"{f}__sstd"), F.lit(0.0)), F.col("_floor")).alias(f"{f}__std")]
    return with_floor.select(*cols)


def profile_long(profile: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"),
                     F.col(f"{f}__std").alias("std")) for f in features]
    return profile.select(*list(by), F.inline(F.array(*rows)))


def raw_stats(train: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Wide ``<f>__mean`` and unfloored ``<f>__sstd`` (0 for constant features, null below 2 values)."""
    aggs = []
    for f in features:
        sstd = F.when(F.count(f) < 2, F.lit(None)).when(F.min(f) == F.max(f), F.lit(0.0)).otherwise(F.stddev_samp(f))
        aggs += [F.avg(f).alias(f"{f}__mean"), sstd.alias(f"{f}__sstd")]
    return train.groupBy(*list(by)).agg(*aggs)


def inference_baseline(scored: DataFrame, by: Sequence[str] = (), pred_col: str = "prediction",
                       min_rows: int = 10, min_share: float = 0.1) -> DataFrame:
    """Without training data: the predicted-normal rows when there are at least
    max(min_rows, floor(min_share * n)) of them, else all rows. Returns per group
    (baseline, n_rows); :func:`baseline_rows` returns the rows themselves."""
    agg = scored.groupBy(*list(by)).agg(F.count(F.lit(1)).alias("_n"),
                                        F.count_if(F.col(pred_col) == 0).alias("_m"))
    enough = F.col("_m") >= F.greatest(F.lit(min_rows), F.floor(F.lit(min_share) * F.col("_n")))
    return agg.select(*list(by), F.when(enough, "predicted_normal").otherwise("all_rows").alias("baseline"),
                      F.when(enough, F.col("_m")).otherwise(F.col("_n")).cast("long").alias("n_rows"))


def baseline_rows(scored: DataFrame, by: Sequence[str] = (), pred_col: str = "prediction") -> DataFrame:
    choice = inference_baseline(scored, by, pred_col).select(*list(by), "baseline")
    j = join_on(scored, choice, by)
    return j.where((F.col("baseline") == "all_rows") | (F.col(pred_col) == 0)).drop("baseline")


# ---------------------------------------------------------------- contributions

def contributions_wide(df: DataFrame, profile: DataFrame, features: Sequence[str],
                       by: Sequence[str] = ()) -> DataFrame:
    """Replace each feature by its contribution abs(x - mean) / std (null x gives null;
    a feature missing from the profile gives null and ranks last)."""
    by = list(by)
    prof_cols = [c for c in profile.columns if c not in by]
    keep = [c for c in df.columns if c not in features]
    j = join_on(df, profile, by, how="left")
    out = []
    for f in features:
        if f"{f}__mean" in prof_cols:
            out.append((F.abs(F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__std")).alias(f))
        else:
            out.append(F.lit(None).cast("double").alias(f))
    return j.select(*keep, *out)


def unpivot_features(df: DataFrame, keys: Sequence[str], features: Sequence[str],
                     value_name: str = "value") -> DataFrame:
    """Wide features to rows (keys..., feature, value)."""
    return df.unpivot(list(keys), list(features), "feature", value_name)


def largest_feature(features: Sequence[str]) -> Column:
    """The name of the feature with the largest value in a row: nulls skipped, ties to the
    earlier feature, null when all are null."""
    top = F.greatest(*[F.col(f) for f in features])
    return F.coalesce(*[F.when(F.col(f) == top, F.lit(f)) for f in features])


def rank_features(wide: DataFrame, keys: Sequence[str], features: Sequence[str], top_k: int,
                  value_name: str = "contribution_score") -> DataFrame:
    """Unpivot one row per key group and keep the top_k features by value (descending,
    nulls last, ties to the lower feature position), with a 1-based ``rank``."""
    keys = list(keys)
    structs = [F.struct(F.lit(i).alias("_pos"), F.lit(f).alias("feature"), F.col(f).alias(value_name))
               for i, f in enumerate(features)]
    long = wide.select(*keys, F.inline(F.array(*structs)))
    w = Window.partitionBy(*keys).orderBy(F.col(value_name).desc_nulls_last(), F.col("_pos"))
    return (long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_k)
            .drop("_pos"))


def root_causes_global(flagged_contrib: DataFrame, all_groups: DataFrame, features: Sequence[str],
                       by: Sequence[str] = (), top_k: int = 5) -> DataFrame:
    """Top-k features by mean contribution over flagged rows per group. A group of
    ``all_groups`` with no flagged row gives one row: rank 1, feature 'none', score 0.0."""
    by = list(by)
    means = flagged_contrib.groupBy(*by).agg(F.count(F.lit(1)).alias("_nflag"),
                                             *[F.avg(f).alias(f) for f in features])
    means = means.where(F.col("_nflag") > 0)
    ranked = rank_features(means.drop("_nflag"), by, features, top_k) \
        .select(*by, "rank", "feature", "contribution_score")
    groups = all_groups.select(*by).distinct() if by else all_groups.sparkSession.range(1).select()
    empty = (groups.join(means.select(*by), on=by, how="left_anti") if by
             else groups.crossJoin(means.select(F.count(F.lit(1)).alias("_m"))).where(F.col("_m") == 0))
    sentinel = empty.select(*by, F.lit(1).alias("rank"), F.lit("none").alias("feature"),
                            F.lit(0.0).alias("contribution_score"))
    return ranked.unionByName(sentinel)


# ---------------------------------------------------------------- segments

def anomaly_segments(flagged: DataFrame, by: Sequence[str] = (), seq_col: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Maximal runs of consecutive positions among flagged rows.

    Returns ``(segments, membership)``: segments ``(by..., segment_id, start_seq,
    end_seq, n_rows)`` numbered from 0 by start within a group, and membership
    ``(by..., seq, segment_id)``. A run's rows share ``seq - rank``; both ranks are
    two-level, so a long series is never sorted in one task.
    """
    by = list(by)
    rows = flagged.select(*by, seq_col)
    ranked = dense_position(rows, by, [seq_col], F.col(seq_col), out_col="_r")
    islands = ranked.withColumn("_island", F.col(seq_col) - F.col("_r"))
    seg = (islands.groupBy(*by, "_island")
           .agg(F.min(seq_col).alias("start_seq"), F.max(seq_col).alias("end_seq")))
    seg = dense_position(seg, by, ["start_seq"], F.col("start_seq"), out_col="segment_id")
    seg = seg.withColumn("segment_id", F.col("segment_id").cast("int")) \
             .withColumn("n_rows", F.col("end_seq") - F.col("start_seq") + 1)
    membership = islands.join(seg.select(*by, "_island", "segment_id"), on=[*by, "_island"]) \
                        .select(*by, seq_col, "segment_id")
    return seg.select(*by, "segment_id", "start_seq", "end_seq", "n_rows"), membership


def root_causes_by_segment(segment_contrib: DataFrame, segments: DataFrame, features: Sequence[str],
                           by: Sequence[str] = (), top_k: int = 5) -> DataFrame:
    """Top-k features by mean contribution within each segment (rank from 1)."""
    by = list(by)
    means = segment_contrib.groupBy(*by, "segment_id").agg(*[F.avg(f).alias(f) for f in features])
    ranked = rank_features(means, [*by, "segment_id"], features, top_k)
    return (ranked.join(segments.select(*by, "segment_id", "start_seq", "end_seq"), on=[*by, "segment_id"])
            .select(*by, "segment_id", "start_seq", "end_seq", "rank", "feature", "contribution_score"))


# ---------------------------------------------------------------- incidents

def overlap_pairs(left: DataFrame, right: DataFrame, by: Sequence[str], l_bounds: tuple[str, str],
                  r_bounds: tuple[str, str], bucket_width: int = 4096) -> DataFrame:
    """Pairs of rows whose closed intervals overlap, within equal ``by`` keys.

    Both sides are cut into position buckets, so the join has an equi key besides the
    group and a hot group does not become one nested loop. Each pair is kept once: in
    the bucket where the overlap starts. Left intervals are first cut to the range that the
    right side covers, so their length costs nothing.
    """
    by = list(by)
    ls, le = l_bounds
    rs, re_ = r_bounds
    w = F.lit(int(bucket_width))
    covered = right.groupBy(*by).agg(F.min(rs).alias("_lo"), F.max(re_).alias("_hi"))
    near = join_on(left, covered, by).where((F.col(ls) <= F.col("_hi")) & (F.col(le) >= F.col("_lo")))
    lb = near.withColumn("_b", F.explode(F.sequence(F.floor(F.greatest(F.col(ls), F.col("_lo")) / w),
                                                    F.floor(F.least(F.col(le), F.col("_hi")) / w)))).drop("_lo", "_hi")
    rb = right.withColumn("_b", F.explode(F.sequence(F.floor(F.col(rs) / w), F.floor(F.col(re_) / w))))
    j = lb.join(rb, on=[*by, "_b"])
    first = F.floor(F.greatest(F.col(ls), F.col(rs)) / w)
    return j.where((F.col(rs) <= F.col(le)) & (F.col(re_) >= F.col(ls)) & (F.col("_b") == first)).drop("_b")


def match_incidents(incidents: DataFrame, segment_causes: DataFrame, by: Sequence[str] = ("machine_id",),
                    bucket_width: int = 4096) -> DataFrame:
    """Each incident takes its earliest (lowest id) overlapping segment; ``hit_at_k`` is
    true when any of that segment's ranked features is among the incident's channels.
    Unmatched incidents keep a null id, an empty list and no hit."""
    by = list(by)
    tops = (segment_causes.groupBy(*by, "segment_id", "start_seq", "end_seq")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "feature"))).alias("_r"))
            .select(*by, "segment_id", F.col("start_seq").alias("_s"), F.col("end_seq").alias("_e"),
                    F.transform("_r", lambda x: x["feature"]).alias("predicted_top_features")))
    inc = incidents.select("note_id", *by, "start_seq", "end_seq", F.col("channels").alias("ground_truth_channels"))
    pairs = overlap_pairs(inc.select("note_id", *by, "start_seq", "end_seq"), tops, by,
                          ("start_seq", "end_seq"), ("_s", "_e"), bucket_width)
    best = (pairs.groupBy(*by, "note_id")
            .agg(F.min_by(F.struct("segment_id", "predicted_top_features"), F.col("segment_id")).alias("_m"))
            .select(*by, "note_id", F.col("_m.segment_id").alias("matched_segment_id"),
                    F.col("_m.predicted_top_features").alias("_feats")))
    out = inc.join(best, on=[*by, "note_id"], how="left")
    feats = F.coalesce(F.col("_feats"), F.array().cast("array<string>"))
    hit = F.coalesce(F.arrays_overlap(feats, F.col("ground_truth_channels")), F.lit(False))
    return out.select("note_id", *by, "start_seq", "end_seq", "ground_truth_channels",
                      F.col("matched_segment_id").cast("int"), feats.alias("predicted_top_features"),
                      hit.alias("hit_at_k"))


def rca_hit_rate(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hits over all incidents (unmatched count as misses), incident and matched counts."""
    agg = matches.groupBy(*list(by)).agg(F.count(F.lit(1)).alias("n_incidents"),
                                         F.count("matched_segment_id").alias("n_matched"),
                                         F.count_if(F.col("hit_at_k")).alias("_hits"))
    return agg.select(*list(by), F.when(F.col("n_incidents") > 0, F.col("_hits") / F.col("n_incidents"))
                      .alias("hit_rate"), "n_incidents", "n_matched")


# ---------------------------------------------------------------- deviations

def signed_z(features: Sequence[str], zero_std_as_zero: bool = False) -> list[Column]:
    """z per feature from joined ``<f>__mean`` / ``<f>__sstd``; null when std is 0 or null
    (or 0 when ``zero_std_as_zero``) and when x is null."""
    out = []
    for f in features:
        std = F.col(f"{f}__sstd")
        z = (F.col(f) - F.col(f"{f}__mean")) / std
        if zero_std_as_zero:
            z = F.when(F.col(f).isNull(), F.lit(None)).when(std == 0, F.lit(0.0)).otherwise(z)
        else:
            z = F.when(std == 0, F.lit(None)).otherwise(z)
        out.append(z.alias(f))
    return out


def deviation_exceedances(rows: DataFrame, stats: DataFrame, features: Sequence[str], keys: Sequence[str],
                          by: Sequence[str] = (), levels: Sequence[int] = (3, 5, 10)) -> DataFrame:
    """Per row and level: channels with abs(z) >= level, and the row's largest abs(z)."""
    by = list(by)
    z = join_on(rows, stats, by, how="left").select(*keys, *signed_z(features))
    absz = [F.abs(F.col(f)) for f in features]
    max_abs = F.greatest(*absz) if len(absz) > 1 else absz[0]
    per_level = [F.struct(F.lit(int(lv)).alias("level"),
                          sum((F.coalesce(a >= lv, F.lit(False)).cast("long") for a in absz), F.lit(0).cast("long"))
                          .alias("n_cells")) for lv in levels]
    return z.select(*keys, max_abs.alias("max_abs_z"), F.inline(F.array(*per_level))) \
            .select(*keys, "level", "n_cells", "max_abs_z")


def dominant_feature(rows: DataFrame, stats: DataFrame, features: Sequence[str], keys: Sequence[str],
                     by: Sequence[str] = ()) -> DataFrame:
    """Per row the feature with the largest abs(z) (ties to the lower position); a zero
    std scores 0 and null values are skipped; a row with no value gives nulls."""
    by = list(by)
    z = join_on(rows, stats, by, how="left").select(*keys, *signed_z(features, zero_std_as_zero=True))
    cands = F.filter(F.array(*[F.struct(F.abs(F.col(f)).alias("abs_z"), F.lit(-i).alias("_neg"),
                                        F.lit(f).alias("feature")) for i, f in enumerate(features)]),
                     lambda s: s["abs_z"].isNotNull())
    best = F.array_max(cands)
    return z.select(*keys, best["feature"].alias("feature"), best["abs_z"].alias("abs_z"))


def audit_incidents(readings: DataFrame, incidents: DataFrame, by: Sequence[str], width: int = 1024) -> DataFrame:
    """Per group, how incidents ``(by..., start_seq, end_seq)`` and labelled readings
    ``(by..., seq, label)`` agree.

    Incidents are cut to the readings' range and into pieces of ``width`` positions. Equal pieces
    collapse, so long and repeated incidents cost no more than the positions they cover.
    """
    by = list(by)

    def same(a: str, b: str):
        return functools.reduce(operator.and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in by])

    last = readings.groupBy(*by).agg(F.max("seq").alias("last"))
    known = incidents.alias("i").join(last.alias("l"), same("i", "l"), "left").select("i.*", "last")
    cut = (known.where("last IS NOT NULL")
           .select(*by, F.greatest("start_seq", F.lit(0)).alias("lo"), F.least("end_seq", "last").alias("hi"))
           .where("lo <= hi")
           .withColumn("piece", F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor(F.col("hi") / width)))))
    pieces = cut.select(*by, "piece", F.greatest("lo", F.col("piece") * width).alias("lo"),
                        F.least("hi", (F.col("piece") + 1) * width - 1).alias("hi")).distinct()
    covered = readings.withColumn("piece", F.floor(F.col("seq") / width)).alias("r").join(
        pieces.alias("p"), same("r", "p") & (F.col("r.piece") == F.col("p.piece"))
        & F.col("r.seq").between(F.col("p.lo"), F.col("p.hi")), "left_semi")
    label = F.col("label")
    outside = F.col("last").isNull() | (F.col("end_seq") > F.col("last"))
    parts = [known.groupBy(*by).agg(F.count("*").alias("n_incidents"), F.count_if(outside).alias("n_out_of_range")),
             readings.groupBy(*by).agg(F.count_if(label == 1).alias("n_anomalies")),
             covered.groupBy(*by).agg(F.count_if(label == 1).alias("n_anomalies_covered"),
                                      F.count_if(label == 0).alias("n_normal_covered"),
                                      F.count_if(label.isNull()).alias("n_unlabelled_covered"))]
    counts = [c for p in parts for c in p.columns if c not in by]
    together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
