"""Preparation: feature selection, labels, splits and standard scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.columns import safe_scale, seeded_unit_hash
from faultline.operators._util import join_on
from faultline.operators.ranking import dense_position


# ---------------------------------------------------------------- columns and labels

def select_features(df: DataFrame, label_col: str | None, drop: Sequence[str] = (),
                    key_cols: Sequence[str] = (), strict: bool = True) -> DataFrame:
    """Keys, then features (every other column, in table order), then ``label``.

    ``strict``: a missing label or drop column raises. Otherwise missing drop columns
    are ignored and a missing label column gives a null label.
    """
    cols = df.columns
    missing = [c for c in list(drop) + ([label_col] if label_col else []) if c not in cols]
    if strict and missing:
        raise ValueError(f"columns not found: {missing}")
    excluded = set(drop) | set(key_cols) | ({label_col} if label_col else set())
    features = [c for c in cols if c not in excluded]
    label = (F.col(label_col).cast("int") if label_col and label_col in cols
             else F.lit(None).cast("int"))
    return df.select(*key_cols, *features, label.alias("label"))


def name_channels(df: DataFrame, names: Sequence[str] | None = None, prefix: str = "channel_") -> DataFrame:
    """Rename every column to ``channel_0..`` or to the given names."""
    new = list(names) if names is not None else [f"{prefix}{i}" for i in range(len(df.columns))]
    if len(new) != len(df.columns):
        raise ValueError(f"{len(new)} names for {len(df.columns)} columns")
    return df.toDF(*new)


def binarize_label(df: DataFrame, class_col: str, anomaly_label, out_col: str = "label") -> DataFrame:
    """1 where the class equals the anomaly class, else 0 (null class gives 0)."""
    return df.withColumn(out_col, F.coalesce((F.col(class_col) == F.lit(anomaly_label)), F.lit(False)).cast("int"))


def normal_only(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows with label 0: the training rows of a one-class detector."""
    return df.where(F.col(label_col) == 0)


# ---------------------------------------------------------------- splits

def holdout_split(df: DataFrame, key_col: str, test_size: float = 0.2, seed: int = 42,
                  out_col: str = "split") -> DataFrame:
    """Random split with exactly ceil(test_size * n) test rows.

    Rows are ordered by a seeded hash of the key; the first rows are test. The hash is
    uniform, so the distributed rank spreads evenly over buckets.
    """
    h = seeded_unit_hash(seed, key_col)
    ranked = dense_position(df.withColumn("_h", h), [], ["_h", key_col], F.col("_h"), out_col="_rank")
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    m = F.ceil(F.lit(float(test_size)) * F.col("_total"))
    return (join_on(ranked, total, []).withColumn(out_col, F.when(F.col("_rank") < m, "test").otherwise("train"))
            .drop("_h", "_rank", "_total"))


def stratified_quotas(df: DataFrame, strat_col: str, test_size: float) -> DataFrame:
    """Per class: n and its test quota. The test part holds ceil(test_size * n) rows, shared
    in proportion to class sizes and rounded by largest remainder (ties to the lower class)."""
    counts = df.groupBy(strat_col).agg(F.count(F.lit(1)).alias("_nc"))
    total_w = Window.partitionBy()
    # the class table has one row per class value, so these windows are tiny
    c = counts.withColumn("_n", F.sum("_nc").over(total_w))
    c = c.withColumn("_t", F.ceil(F.lit(float(test_size)) * F.col("_n")))
    c = c.withColumn("_ideal", F.col("_t") * F.col("_nc") / F.col("_n"))
    c = c.withColumn("_fl", F.floor("_ideal")).withColumn("_rem", F.col("_ideal") - F.col("_fl"))
    c = c.withColumn("_left", F.col("_t") - F.sum("_fl").over(total_w))
    order = Window.orderBy(F.col("_rem").desc(), F.col(strat_col).asc_nulls_first())
    c = c.withColumn("_pos", F.row_number().over(order) - 1)
    quota = (F.col("_fl") + (F.col("_pos") < F.col("_left")).cast("long")).cast("long")
    return c.select(strat_col, F.col("_nc").alias("n_class"), quota.alias("quota"))


def stratified_split(df: DataFrame, key_col: str, strat_col: str, test_size: float = 0.3,
                     seed: int = 42, out_col: str = "split") -> DataFrame:
    """Random split keeping class proportions; membership is a fixed function of seed and key."""
    quotas = stratified_quotas(df, strat_col, test_size)
    h = seeded_unit_hash(seed, key_col)
    ranked = dense_position(df.withColumn("_h", h), [strat_col], ["_h", key_col], F.col("_h"), out_col="_rank")
    joined = ranked.join(quotas, on=ranked[strat_col].eqNullSafe(quotas[strat_col]), how="inner")
    return (joined.withColumn(out_col, F.when(F.col("_rank") < F.col("quota"), "test").otherwise("train"))
            .drop(quotas[strat_col]).drop("_h", "_rank", "quota", "n_class"))


# ---------------------------------------------------------------- scaling

def scaler_fit(train: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Wide statistics per group: ``<f>__n``, ``<f>__mean`` and ``<f>__scale`` (population
    std, or 1 when it is 0 or there are no values; a constant feature counts as std 0
    even when the floating-point sum leaves a residue). One pass with partial
    aggregation."""
    by = list(by)
    aggs = []
    for f in features:
        # min == max means a constant feature: its std is 0 exactly, not a rounding residue
        std = F.when(F.min(f) == F.max(f), F.lit(0.0)).otherwise(F.stddev_pop(f))
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__mean"), std.alias(f"{f}__std")]
    stats = train.groupBy(*by).agg(*aggs)
    out = [F.col(c) for c in by]
    for f in features:
        out += [F.col(f"{f}__n"), F.col(f"{f}__mean"), safe_scale(F.col(f"{f}__std")).alias(f"{f}__scale")]
    return stats.select(*out)


def scaler_long(stats: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Wide scaler statistics as rows (by..., feature, mean, scale, n)."""
    by = list(by)
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"),
                        F.col(f"{f}__scale").alias("scale"), F.col(f"{f}__n").alias("n")) for f in features]
    return stats.select(*by, F.inline(F.array(*structs)))


def scaler_transform(df: DataFrame, stats: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / scale per feature with the group's statistics; null stays null, and a group
    without statistics gets nulls."""
    by = list(by)
    keep = [c for c in df.columns if c not in features]
    j = join_on(df, stats.select(*by, *[F.col(f"{f}__{s}") for f in features for s in ("mean", "scale")]), by,
                how="left")
    return j.select(*keep, *[((F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__scale")).alias(f) for f in features])


def rows_without_nulls(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    return df.where(cond)


def rows_with_nulls(df: DataFrame, features: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for f in features:
        cond = cond | F.col(f).isNull() | F.isnan(f)
    return df.where(cond)
