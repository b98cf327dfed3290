"""Statistics over the days before each day, from one aggregate per day.

Readings are aggregated once per group and day. A trailing window then pools at most
``days`` of these small rows, so no reading is copied into the windows that it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pooled_mean(parts: Column) -> Column:
    total = F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p["n"] * p["mean"])
    return F.try_divide(total, _pooled_count(parts))


def _pooled_count(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0).cast("long"), lambda acc, p: acc + p["n"])


def _pooled_squares(parts: Column, mean: Column) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p["m2"] + p["n"] * F.pow(p["mean"] - mean, 2.0))


def trailing_stats(df: DataFrame, features: Sequence[str], by: Sequence[str], day_col: str = "day",
                   days: int = 7) -> DataFrame:
    """Per group and day with rows: ``<f>__mean``, ``<f>__scale`` (population std, 1 when all
    values are equal) and ``<f>__sstd`` (sample std, 0 when all values are equal) over the
    ``days`` calendar days before it. The mean is null when those days hold no value.

    Squared deviations are pooled around the common mean, so values far from zero lose no
    precision.
    """
    by = list(by)
    aggs = []
    for f in features:
        part = F.struct(F.count(f).alias("n"), F.avg(f).alias("mean"), (F.var_pop(f) * F.count(f)).alias("m2"),
                        F.min(f).alias("low"), F.max(f).alias("high"))
        aggs.append(F.when(F.count(f) > 0, part).alias(f))
    daily = df.groupBy(*by, day_col).agg(*aggs)
    before = Window.partitionBy(*by).orderBy(F.unix_date(day_col)).rangeBetween(-days, -1)
    parts = daily.select(*by, day_col, *[F.collect_list(f).over(before).alias(f) for f in features])
    pooled = parts.select("*", *[_pooled_mean(F.col(f)).alias(f"{f}__mean") for f in features])
    out = []
    for f in features:
        mean, n = F.col(f"{f}__mean"), _pooled_count(F.col(f))
        squares = _pooled_squares(F.col(f), mean)
        equal = F.array_min(F.transform(f, lambda p: p["low"])) == F.array_max(F.transform(f, lambda p: p["high"]))
        constant = F.coalesce(equal, F.lit(True))
        out += [mean, F.when(constant, F.lit(1.0)).otherwise(F.sqrt(squares / n)).alias(f"{f}__scale"),
                F.when(constant, F.lit(0.0)).otherwise(F.sqrt(squares / (n - 1))).alias(f"{f}__sstd")]
    return pooled.select(*by, day_col, *out)
