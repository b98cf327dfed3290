"""Near-duplicate lines: one line of each group stays.

A line's set holds its character shingles (12 characters; a shorter line is one shingle).
MinHash signatures come from all shingles, bands of two coordinates select candidates, the
exact Jaccard similarity of the sets confirms them, and connected lines form a group. Before
that, parity bits rule out most candidates: every shingle flips one of 1,024 bits, so two
sets differ in at least as many shingles as their lines differ in bits. No link is lost by it. The
group's line in the document with the smallest id stays, there the first one; all others go.
At the threshold 0.75 about one pair in a thousand is not compared, and up to five in a
thousand among lines of fewer than 20 characters.

Equal lines are one line from the start, so frequent lines cost nothing extra. Lines
without a visible character separate paragraphs and always stay. Null texts stay null. Rows
that share an id count as one document, and so do all rows without an id.

Everything runs in built-in expressions. Lines are named by a 64-bit hash.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, functions as F

from faultline.llm.components import bucket_links, connected_components
from faultline.llm.storage import store

SHINGLE = 12
BANDS, ROWS = 8, 2
PARITIES = [f"p{i}" for i in range(16)]
_random = random.Random(41)
#: Masks with different leading bits pick different shingles, also from a line that has only a few.
MASKS = [(lead << 28) + _random.randrange(2**28) for lead in _random.sample(range(-8, 8), BANDS * ROWS)]


def _lines(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """The visible lines of all texts with their hash ``id`` and place ``pos``."""
    return (docs.select(*columns, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line")))


def _starts(units: str) -> Column:
    """Where the shingles of a line in UTF-16 start, counted in bytes from 1."""
    return F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(units) - (2 * SHINGLE - 1)), F.lit(2))


def signatures(lines: DataFrame) -> DataFrame:
    """(id, m0, m1, ...) with the coordinates of each distinct line."""
    units = lines.select("id", F.encode("line", "UTF-16BE").alias("units"))
    shingles = (units.select("id", "units", F.explode(_starts("units")).alias("at"))
                .select("id", F.hash(F.substring("units", F.col("at"), F.lit(2 * SHINGLE))).alias("shingle")))
    return shingles.groupBy("id").agg(
        *(F.min(F.col("shingle").bitwiseXOR(F.lit(mask))).alias(f"m{i}") for i, mask in enumerate(MASKS)))


def _set(units: str) -> Column:
    return F.array_distinct(F.transform(_starts(units), lambda at: F.xxhash64(F.substring(units, at, F.lit(2 * SHINGLE)))))


def parities(lines: DataFrame) -> DataFrame:
    """(id, size, p0, p1, ...): how many shingles each line's set has, and its parity bits."""
    shingles = (lines.select("id", F.encode("line", "UTF-16BE").alias("units"))
                .select("id", F.explode(_set("units")).alias("shingle"))
                .select("id", F.pmod("shingle", F.lit(len(PARITIES))).alias("word"),
                        F.expr("shiftleft(1L, cast(shiftrightunsigned(shingle, 58) as int))").alias("bit")))
    words = [F.bit_xor(F.when(F.col("word") == i, F.col("bit")).otherwise(F.lit(0))).alias(p) for i, p in enumerate(PARITIES)]
    return shingles.groupBy("id").agg(F.count("*").alias("size"), *words)


def near_lines(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """(id, component) for the lines of ``docs`` that have a near-duplicate."""
    signed = store(signatures(_lines(docs)), "signatures")
    bands = F.array(*(F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)))
    differing = sum((F.bit_count(F.col(f"x.{w}").bitwiseXOR(F.col(f"y.{w}"))) for w in PARITIES), F.lit(0))
    plausible = (100 + threshold) * differing <= (100 - threshold) * (F.col("x.size") + F.col("y.size"))

    def content(ids: DataFrame) -> DataFrame:
        lines = store(_lines(docs).select("id", "line").join(ids, "id", "left_semi").dropDuplicates(["id"]), "lines")
        return lines.join(parities(lines), "id").select(
            "id", F.struct(F.col("line").alias("text"), "size", *PARITIES).alias("item"))

    def similar(pairs: DataFrame) -> DataFrame:
        sets = (pairs.select("a", "b", *(F.encode(f"{side}.text", "UTF-16BE").alias(side) for side in "xy"))
                .select("a", "b", _set("x").alias("x"), _set("y").alias("y"))
                .select("a", "b", (F.size("x") + F.size("y")).alias("sizes"), F.size(F.array_intersect("x", "y")).alias("same")))
        return store(sets, "compared").where(100 * F.col("same") >= threshold * (F.col("sizes") - F.col("same"))).select("a", "b")

    buckets = signed.select("id", F.explode(bands).alias("bucket"))
    links = bucket_links(buckets, content, plausible, similar)
    return connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")


def repeated_lines(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """(unit, drops): the places of the lines that go, for each text that loses any.

    ``unit`` is ``unit_of`` the row.
    """
    near = store(near_lines(docs, threshold), "near-lines")
    places = store(_lines(docs, unit_of().alias("unit"), "doc_id").select("unit", "doc_id", "pos", "id"), "places")
    seen = places.groupBy("id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = (seen.join(near, "id", "left").where("n > 1 OR component IS NOT NULL")
              .select("id", "first", F.coalesce("component", "id").alias("component")))
    groups = store(groups, "line-groups")
    keepers = groups.groupBy("component").agg(F.min("first").alias("keeper"))
    groups = groups.join(keepers, "component").select("id", "component", "keeper")
    found = places.join(groups, "id").select(
        "unit", F.struct("component", "pos", F.col("doc_id").eqNullSafe(F.col("keeper")).alias("own")).alias("line"))
    lines = found.groupBy("unit").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    later = F.filter("lines", lambda x, i: ~x["own"] | ((i > 0) & (F.get("lines", i - 1)["component"] == x["component"])))
    return lines.select("unit", F.transform(later, lambda x: x["pos"]).alias("drops")).where(F.size("drops") > 0)


def unit_of() -> Column:
    """Names a row by its id and text."""
    return F.xxhash64("doc_id", "text")


def drop_repeated_lines(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """``docs`` with the repeated lines removed from ``text`` and ``n_dropped`` (int) appended."""
    columns = [c for c in docs.columns if c != "n_dropped"]
    drops = repeated_lines(docs, threshold).withColumnRenamed("unit", "_unit").withColumnRenamed("drops", "_drops")
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drops"))
    rest = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    # a column of its own, or the text would be split again for every line
    lines = F.when(F.col("_drops").isNotNull(), F.split("text", "\n"))
    joined = docs.withColumn("_unit", unit_of()).join(drops, "_unit", "left").withColumn("_lines", lines)
    return joined.select(*(F.when(F.col("_drops").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text"
                           else F.col(f"`{c}`") for c in columns),
                         F.coalesce(F.size("_drops"), F.lit(0)).alias("n_dropped"))
