"""Join and naming helpers used by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(df: DataFrame, other: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``by``; with no keys ``other`` must be one row and is broadcast.

    With keys, the join strategy is left to Spark: adaptive execution turns it into a
    broadcast when the measured size of ``other`` is below the broadcast threshold and
    splits skewed partitions of ``df`` otherwise.
    """
    by = list(by)
    if not by:
        return df.crossJoin(F.broadcast(other))
    return df.join(other, on=by, how=how)


def grouped(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*list(by))


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` into the session's shuffle width before Python-heavy
    grouped work, so adaptive coalescing of small shuffles does not put every group on
    one core. The following groupBy on the same keys reuses this partitioning."""
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *list(keys))
