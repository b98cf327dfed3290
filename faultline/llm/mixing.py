"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target number of words, so each of its documents should be taken a
fractional number of times. The whole part is taken as it is; the fractions are rounded
against each other: of two documents one hands words to the other, by chance in either
direction, until one of them is taken or left entirely. The sum of words stays what it was,
and each document's expected share too. Documents are settled in small groups; what each
group leaves over goes to the next level of a reduction tree until one document per source
remains. It is taken if that brings the total nearer to the target, which the total then misses
by half of that document at most.

The chances come from hashes of the rows, so reruns agree. Sources are ordered by name in
code points, rows without a source form the last one. Documents without words take no part
and are taken zero times. Identical rows count as one document with several copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from faultline.llm.storage import store

GROUP = 128
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """(source, source_size, target) for a table of documents (source, size).

    The targets are proportional to the weights, which repeat over the ordered sources, and add
    up to ``share`` times all sizes. No target exceeds ``limit`` times its source's size; the
    excess is shared out again by weight among the others. The windows hold a row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
             .withColumn("most", limit * F.col("source_size")))
    # sources reach their limit in the order of limit by weight; the level is what the rest gets per weight
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    table = table.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return table.withColumn("open", open_level).select(
        "source", "source_size",
        F.coalesce(F.least("most", F.col("open") * F.col("weight")), F.col("most")).alias("target"))


def _settle(state: Column, item: Column) -> Column:
    """Round the held document against the next one; ``state`` is (held, settled)."""
    held = state["held"]
    up = F.least(held["size"] - held["mass"], item["mass"])
    down = F.least(held["mass"], item["size"] - item["mass"])
    rise = item["chance"] * (up + down) < down
    filled = F.when(rise, held["size"] - held["mass"] <= item["mass"]).otherwise(held["mass"] <= item["size"] - item["mass"])
    moved = F.when(rise, up).otherwise(-down)

    def with_mass(row: Column, mass: Column) -> Column:
        return F.struct(row["order"].alias("order"), row["chance"].alias("chance"), row["unit"].alias("unit"),
                        row["size"].alias("size"), mass.alias("mass"))

    # ``filled``: the held document is now taken (rise) or left (not rise); else the next one is settled
    done = F.when(filled, with_mass(held, F.when(rise, held["size"]).otherwise(F.lit(0.0)))).otherwise(
        with_mass(item, F.when(rise, F.lit(0.0)).otherwise(item["size"])))
    rest = F.when(filled, with_mass(item, item["mass"] - moved)).otherwise(with_mass(held, held["mass"] + moved))
    return F.struct(rest.alias("held"), F.concat(state["settled"], F.array(done)).alias("settled"))


def _chance(unit: str, turn: int) -> Column:
    """A number from 0 to 1 that depends on the unit and the turn only."""
    return F.pmod(F.xxhash64(unit, F.lit(turn)), F.lit(1 << 52)) / (1 << 52)


def _round(units: DataFrame) -> DataFrame:
    """(unit, taken) for units (source, unit, size, mass): all taken or all left."""
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / GROUP).cast("long").alias("groups"))
    item = F.struct((-F.col("size")).alias("order"), _chance("unit", 0).alias("chance"), "unit",
                    F.col("size").cast("double").alias("size"), "mass")
    level = (units.join(counts, units["source"].eqNullSafe(counts["source"])).drop(counts["source"])
             .select("source", "groups", F.pmod(F.xxhash64("unit"), "groups").alias("group"), item.alias("item")))
    settled = []
    while True:
        groups = level.groupBy("source", "groups", "group").agg(F.sort_array(F.collect_list("item")).alias("items"))
        first = F.struct(F.get("items", F.lit(0)).alias("held"), F.slice("items", 1, 0).alias("settled"))
        folded = groups.select("source", "groups", "group", F.aggregate(
            F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), first, _settle).alias("state"))
        folded = store(folded, "rounding")
        settled.append(folded.select(F.explode("state.settled").alias("item")))
        largest = folded.agg(F.max("groups")).first()[0]
        if largest is None or largest <= 1:
            break
        level = folded.select("source", F.ceil(F.col("groups") / GROUP).cast("long").alias("groups"),
                              F.floor(F.col("group") / GROUP).alias("group"),
                              F.col("state.held").withField("chance", _chance("state.held.unit", len(settled))).alias("item"))
    last = folded.select("state.held.*").select("unit", (2 * F.col("mass") >= F.col("size")).alias("taken"))
    for part in settled:
        last = last.unionByName(part.select(F.col("item.unit").alias("unit"), (F.col("item.mass") > 0).alias("taken")))
    return last


def plan_mix(docs: DataFrame, **targets) -> DataFrame:
    """How often each document is taken: unit, copies, doc_id, source, size, source_size, target, times.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``unit`` is ``unit_of`` a row, ``copies`` how
    many such rows there are and ``times`` how often each is taken. ``targets`` go to ``source_targets``.
    """
    rows = docs.select(unit_of().alias("unit"), "doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    units = store(rows.groupBy("unit", "doc_id", "source", "size").agg(F.count("*").alias("copies")), "documents")
    shares = store(source_targets(units.select("source", (F.col("size") * F.col("copies")).alias("size")), **targets),
                   "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (units.join(shares.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
               .withColumn("rate", rate).withColumn("whole", F.floor("rate")))
    words = F.col("size") * F.col("copies")
    open_units = planned.where("size > 0 AND rate > whole").select(
        "source", "unit", words.alias("size"), ((F.col("rate") - F.col("whole")) * words).alias("mass"))
    times = F.when(F.col("size") > 0, F.col("whole") + F.coalesce(F.col("taken"), F.lit(False)).cast("long")).otherwise(0)
    return (planned.join(_round(open_units), "unit", "left").withColumn("times", times.cast("long"))
            .select("unit", "copies", "doc_id", "source", "size", "source_size", "target", "times"))


def unit_of() -> Column:
    """Names a row by its id, source and text."""
    return F.xxhash64("doc_id", "source", "text")


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as it is taken."""
    times = plan_mix(docs, **targets).where("times > 0").select(F.col("unit").alias("_unit"), "times")
    return (docs.withColumn("_unit", unit_of()).join(times, "_unit")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(docs.columns))
