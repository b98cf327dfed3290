"""Connected components of a graph given as a table of links, by distributed union-find.

Two alternating steps hang every node below the smallest neighbour that it knows: first its
larger neighbours, then itself and its smaller ones. The links end as stars around the
smallest node of each component, after a number of rounds that grows with the logarithm of
the component size. Only built-in joins and minima are used, so a node with very many links
is pre-aggregated and split like any other key.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from faultline.llm.storage import store

#: Members of a bucket that a round compares with each other.
PART_MEMBERS = 16
#: Rounds end when a smaller share of their pairs is similar.
RARE = 0.1


def _hang(links: DataFrame) -> DataFrame:
    """One round over links (u, v) with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.where("u <> v").distinct()
    small = large.groupBy("u").agg(F.min("v").alias("m"))
    moved = large.join(small, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(small.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Links may repeat, point either way or join a node to itself; null ends are ignored.
    """
    now = store(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where(f"{a} IS NOT NULL AND {b} IS NOT NULL").where("u <> v").distinct(), "links")
    state = None
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        now = store(_hang(now), "links")
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def bucket_links(buckets: DataFrame, content: Callable[[DataFrame], DataFrame], plausible: Column,
                 similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that join all similar members of the same buckets.

    ``buckets`` holds (bucket, id). ``content`` returns (id, item) for a table of ids, where item
    is a struct. ``plausible`` cheaply rules out pairs by their items ``x`` and ``y``; ``similar``
    keeps the truly similar of the pairs (a, b, x, y).

    First one member of each bucket, the hub, is compared with all others. So many similar members
    become one group at a cost in proportion to their number. Members that are similar to each other,
    but not to the hub, meet in the rounds that follow: each deals the members of a bucket anew into
    small parts and compares those of different groups within a part. Once a round's pairs are hardly
    ever similar, or few pairs are left, all remaining pairs of different groups are compared, so no
    link that would join two groups is left out.
    """
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = store(buckets.join(shared, "bucket").select("bucket", "id"), "buckets")
    items = store(content(members.select("id").distinct()), "items")

    def similar_of(pairs: DataFrame) -> DataFrame:
        both = (pairs.distinct().join(items.select(F.col("id").alias("a"), F.col("item").alias("x")), "a")
                .join(items.select(F.col("id").alias("b"), F.col("item").alias("y")), "b"))
        return store(similar(both.where(plausible)), "links")

    def open_members(placed: DataFrame, mixed: DataFrame) -> DataFrame:
        """The members of buckets with several groups, with all of their items but the text."""
        rest = placed.join(mixed.select("bucket", F.col("n").alias("members")), "bucket")
        return store(rest.join(items.select("id", F.col("item").dropFields("text").alias("item")), "id"), "open-buckets")

    def across(rest: DataFrame, *part: Column) -> DataFrame:
        """The plausible pairs of different groups that share a bucket and a ``part``."""
        parts = [f"part{i}" for i in range(len(part))]
        rest = rest.select("bucket", *(c.alias(p) for c, p in zip(part, parts)), "id", "component", "item")
        one = rest.withColumnsRenamed({"id": "a", "component": "p", "item": "x"})
        other = rest.withColumnsRenamed({"id": "b", "component": "q", "item": "y"})
        different = (F.col("a") > F.col("b")) & (F.col("p") != F.col("q"))
        return one.join(other, ["bucket", *parts]).where(different & plausible).select("a", "b")

    links = store(members.select(F.col("id").alias("a"), F.col("id").alias("b")).where("false"), "links")
    placed = members.withColumn("component", F.col("id"))
    few, hits = members.count(), 1.0
    for turn in itertools.count():
        groups = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        mixed = (groups.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
                 .where("n * n > within"))
        left = mixed.agg(F.sum((F.col("n").cast("double") * F.col("n") - F.col("within")) / 2)).first()[0] or 0
        if turn and (left <= few or hits < RARE):
            break
        if turn:
            part = F.pmod(F.xxhash64("id", F.lit(turn)), F.ceil(F.col("members") / PART_MEMBERS))
            pairs = store(across(open_members(placed, mixed), part).distinct(), "pairs")
        else:
            hubs = placed.join(mixed.select("bucket"), "bucket").groupBy("bucket").agg(F.min("id").alias("b"))
            pairs = placed.join(hubs, "bucket").where("id <> b").select(F.col("id").alias("a"), "b")
        new = similar_of(pairs)
        if turn:
            hits = new.count() / max(pairs.count(), 1)
        links = links.unionByName(new)
        found = connected_components(links, "a", "b")
        placed = store(members.join(found, F.col("id") == F.col("node"), "left")
                       .select("bucket", "id", F.coalesce("component", "id").alias("component")), "placed")

    return links.unionByName(similar_of(across(open_members(placed, mixed))))
