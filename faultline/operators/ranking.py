"""Distributed positions and running totals.

A window partitioned only by a group key sorts the whole group in one task; a hot
group (one machine holding a third of the rows) would then run on one core and may
not fit in memory. The helpers here rank in two levels instead: rows are cut into
ordered buckets, each bucket is ranked by a window partitioned by (group, bucket),
and the bucket offsets come from a small table of per-bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators._util import join_on


#: A large group is cut at this number squared, less one, of quantiles.
CUTS = 32


def ordered_buckets(df: DataFrame, by: Sequence[str], value: Column, rows_per_bucket: int) -> DataFrame:
    """Add ``_bkt``: a bucket number that never falls as ``value`` rises within ``by``.

    A group of up to ``rows_per_bucket`` rows is one bucket. A larger one is cut at approximate
    quantiles, so a few stray values don't crowd all others into one bucket. Equal values share
    a bucket; nulls come first.
    """
    by = list(by)
    keyed = df.withColumn("_bv", value.cast("double"))
    shares = [i / CUTS ** 2 for i in range(1, CUTS ** 2)]
    cuts = F.when(F.count(F.lit(1)) > rows_per_bucket, F.percentile_approx("_bv", shares, 10 * CUTS ** 2))
    coarse = F.transform(F.sequence(F.lit(CUTS), F.lit(CUTS ** 2 - 1), F.lit(CUTS)), lambda i: F.get("_cuts", i - 1))
    stats = keyed.groupBy(*by).agg(cuts.alias("_cuts")).withColumn("_coarse", coarse)

    def below(values: str | Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut < F.col("_bv")))

    # every 32nd cut first, then those in between
    first = join_on(keyed, stats, by).withColumn("_first", CUTS * below("_coarse"))
    between = F.slice("_cuts", F.col("_first") + 1, F.lit(CUTS - 1))
    bucket = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(F.col("_first") + below(between))
    return first.withColumn("_bkt", bucket.cast("long")).drop("_bv", "_cuts", "_coarse", "_first")


def dense_position(df: DataFrame, by: Sequence[str], order_cols: Sequence[str | Column],
                   bucket_value: Column, out_col: str = "seq",
                   rows_per_bucket: int = 200_000) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row within ``by`` under ``order_cols``.

    ``bucket_value`` is a numeric expression that never decreases along the order
    (typically the first order column). Groups of more than ``rows_per_bucket`` rows are
    ranked by many tasks.
    """
    by = list(by)
    keyed = ordered_buckets(df, by, bucket_value, rows_per_bucket)
    counts = keyed.groupBy(*by, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, "_bkt").orderBy(*order_cols)
    return (keyed.join(offsets, on=[*by, "_bkt"])
            .withColumn(out_col, (F.col("_off") + F.row_number().over(within) - 1).cast("long"))
            .drop("_bkt", "_off"))


def running_totals(df: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str],
                   descending: bool = True, n_buckets: int = 256,
                   accuracy: int = 10_000) -> DataFrame:
    """Add ``cum_<c>`` for each ``c`` in ``sum_cols``: inclusive running sums along
    ``order_col`` within ``by`` (values of ``order_col`` unique within a group).

    Buckets are equi-depth ranges from approximate quantiles of ``order_col``, so
    skewed values still spread over ``n_buckets`` tasks per group.
    """
    by = list(by)
    pcts = [i / n_buckets for i in range(1, n_buckets)]
    splitters = df.groupBy(*by).agg(F.percentile_approx(order_col, pcts, accuracy).alias("_spl"))
    v = F.col(order_col)
    if descending:
        bucket = F.size(F.filter("_spl", lambda s: s > v))
        order = v.desc()
    else:
        bucket = F.size(F.filter("_spl", lambda s: s < v))
        order = v.asc()
    keyed = join_on(df, splitters, by).withColumn("_bkt", bucket).drop("_spl")
    totals = keyed.groupBy(*by, "_bkt").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bkt", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                           for c in sum_cols])
    upto = Window.partitionBy(*by, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = keyed.join(offsets, on=[*by, "_bkt"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(upto))
    return out.drop("_bkt", *[f"_o_{c}" for c in sum_cols])
