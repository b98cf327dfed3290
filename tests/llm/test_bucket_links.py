"""Links within buckets: all groups are found, at few comparisons."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline.llm.components import bucket_links, connected_components
from faultline.llm.storage import store


def test_a_loose_group_is_joined_without_comparing_all_pairs(spark):
    """Any two members are similar by a chance of one in five, so none is similar to most others."""
    members = spark.range(500).select(F.lit(1).cast("long").alias("bucket"), "id")
    compared = []

    def similar(pairs):
        pairs = store(pairs.select("a", "b"), "compared")
        compared.append(pairs.count())
        return pairs.where(F.pmod(F.xxhash64(F.least("a", "b"), F.greatest("a", "b")), F.lit(5)) == 0)

    def content(ids):
        return ids.select("id", F.struct(F.lit(1).alias("size"), F.lit("").alias("text")).alias("item"))

    links = bucket_links(members, content, F.lit(True), similar)
    assert {r.component for r in connected_components(links, "a", "b").collect()} == {0}
    assert sum(compared) < 15_000  # of 124,750 pairs
