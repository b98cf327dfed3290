"""Positions within large groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline.operators.ranking import dense_position, ordered_buckets


def test_stray_values_leave_buckets_small_and_positions_right(spark):
    stray = [-1e15, 1e15, 2e15]
    rows = spark.range(20_000).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    rows = rows.unionByName(spark.createDataFrame([("a", v) for v in stray] + [("b", 5.0), ("b", 4.0)], "g string, v double"))
    sizes = ordered_buckets(rows, ["g"], F.col("v"), 1000).groupBy("g", "_bkt").count()
    assert sizes.agg(F.max("count")).first()[0] <= 1000
    placed = {(r.g, r.v): r.seq for r in dense_position(rows, ["g"], ["v"], F.col("v"), rows_per_bucket=1000).collect()}
    order = [-1e15, *map(float, range(20_000)), 1e15, 2e15]
    assert placed == {("a", v): i for i, v in enumerate(order)} | {("b", 4.0): 0, ("b", 5.0): 1}
