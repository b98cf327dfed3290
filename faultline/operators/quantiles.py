"""Exact, linearly interpolated percentiles for groups of any size.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which
fails for a hot group. Here an approximate sketch (mergeable, bounded memory) first
gives bounds on both sides of each requested order statistic, from near to far; exact
counts tell the nearest ones that enclose it, and only the distinct values between them
are sorted, each with its number of rows, so ties cost nothing. The answer is always
exact: where the sketch is off, the next bounds hold a few more values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators._util import join_on

#: How far the bounds lie from a percentile, in multiples of the sketch's relative error.
REACH = (2, 40, 800)


def exact_percentiles(df: DataFrame, by: Sequence[str], value_col: str, qs: Sequence[float],
                      rel_error: float = 1e-4) -> DataFrame:
    """Rows ``(by..., q, n, value)``: per group, the percentile ``q`` (0..1) of the
    non-null, non-NaN values, interpolated between order statistics floor and ceil of
    ``q * (n - 1)`` as ``lo + (pos - lo) * (hi - lo)``. Groups without values give no row.
    """
    by = list(by)
    qs = [float(q) for q in qs]
    vals = (df.select(*by, F.col(value_col).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    plan = _bounds(vals, by, qs, rel_error)
    inside = (join_on(vals, plan, by)
              .where((F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b")))
              .groupBy(*by, "_qi", "q", "_n", "_pos", "_lo", "_hi", "_off", "_v").agg(F.count(F.lit(1)).alias("_c")))
    order = Window.partitionBy(*by, "_qi").orderBy("_v")
    # a value holds the ranks from _end - _c up to _end, the end excluded
    ranked = inside.withColumn("_end", F.col("_off") + F.sum("_c").over(order))

    def holds(rank: str) -> Column:
        return (F.col(rank) < F.col("_end")) & (F.col(rank) >= F.col("_end") - F.col("_c"))

    picked = ranked.where(holds("_lo") | holds("_hi"))
    out = (picked.groupBy(*by, "_qi", "q", "_n", "_pos", "_lo")
           .agg(F.max(F.when(holds("_lo"), F.col("_v"))).alias("_vlo"),
                F.max(F.when(holds("_hi"), F.col("_v"))).alias("_vhi")))
    value = F.when(F.col("_pos") == F.col("_lo"), F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    return out.select(*by, "q", F.col("_n").alias("n"), value.alias("value"))


def _bounds(vals: DataFrame, by: list[str], qs: list[float], rel_error: float) -> DataFrame:
    """Per group and percentile: its position among the ``_n`` values with the ranks ``_lo`` and ``_hi``
    around it, bounds ``_a`` and ``_b`` that enclose both, and the number ``_off`` of values below ``_a``."""
    steps = [reach * rel_error for reach in REACH]
    pcts = [p for q in qs for step in steps for p in (max(0.0, q - step), min(1.0, q + step))]
    sketch = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"),
                                   F.percentile_approx("_v", pcts, max(1, round(1.0 / rel_error))).alias("_br"))
    checks = []
    for i in range(0, len(pcts), 2):
        checks.append(F.count_if(F.col("_v") < F.col("_br")[i]).alias(f"_below{i}"))
        checks.append(F.count_if(F.col("_v") <= F.col("_br")[i + 1]).alias(f"_upto{i}"))
    # the counts alone are added up by hashing in compiled code; with the array of bounds among them they would be sorted
    counted = join_on(join_on(vals, sketch, by).groupBy(*by).agg(*checks), sketch, by)
    plans = []
    for number, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        own = range(2 * len(steps) * number, 2 * len(steps) * (number + 1), 2)
        lower = F.coalesce(*(F.when(F.col(f"_below{i}") <= lo, F.struct(F.col("_br")[i].alias("at"), F.col(f"_below{i}").alias("off")))
                             for i in own), F.struct(F.lit(float("-inf")).alias("at"), F.lit(0).cast("long").alias("off")))
        upper = F.coalesce(*(F.when(F.col(f"_upto{i}") > hi, F.col("_br")[i + 1]) for i in own), F.lit(float("inf")))
        plans.append(F.struct(
            F.lit(number).alias("_qi"), F.lit(q).alias("q"), pos.alias("_pos"), lo.cast("long").alias("_lo"),
            hi.cast("long").alias("_hi"), lower["at"].alias("_a"), upper.alias("_b"), lower["off"].alias("_off")))
    return counted.select(*by, "_n", F.inline(F.array(*plans)))


def percentile_by(df: DataFrame, by: Sequence[str], value_col: str, q: float,
                  out_col: str = "threshold") -> DataFrame:
    """One percentile per group as ``(by..., out_col)``."""
    return exact_percentiles(df, by, value_col, [q]).select(*list(by), F.col("value").alias(out_col))


def percentiles_array(df: DataFrame, by: Sequence[str], value_col: str, qs: Sequence[float],
                      out_col: str = "edges") -> DataFrame:
    """Several percentiles per group as an array in the order of ``qs`` (len(qs) elements)."""
    long = exact_percentiles(df, by, value_col, qs)
    return (long.groupBy(*list(by), "n")
            .agg(F.sort_array(F.collect_list(F.struct("q", "value"))).alias("_s"))
            .select(*list(by), "n", F.transform("_s", lambda s: s["value"]).alias(out_col)))


def approx_percentile_by(df: DataFrame, by: Sequence[str], value_col: str, q: float,
                         rel_error: float = 0.005, out_col: str = "threshold") -> DataFrame:
    """Approximate percentile per group from a mergeable sketch, in one pass with bounded
    memory. The result is a value of the group whose rank lies within about
    ``rel_error * n + 0.001 * n`` of the interpolation position ``q * (n - 1)``.

    A sketch answers "the value at rank ceil(p * n)", which can sit almost one rank away
    from ``q * (n - 1)``; for small groups that alone exceeds a relative bound. So the
    sketch is asked for a fine grid of percentages around ``q`` (steps of 0.001), and
    each group keeps the answer whose nominal rank is nearest its own target.
    """
    acc = max(1, int(round(1.0 / rel_error)))
    grid = sorted({min(1.0, max(0.0, round(q + j / 1000.0, 6))) for j in range(-20, 21)})
    vals = df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col))
    agg = vals.groupBy(*list(by)).agg(F.count(F.lit(1)).alias("_n"),
                                      F.percentile_approx(value_col, grid, acc).alias("_v"))
    target = F.lit(float(q)) * (F.col("_n") - 1)
    cands = F.array(*[F.struct(F.abs(F.ceil(F.lit(p) * F.col("_n")) - 1 - target).alias("_d"),
                               F.lit(i).alias("_i"), F.col("_v")[i].alias("_value"))
                      for i, p in enumerate(grid)])
    return agg.select(*list(by), F.array_min(cands)["_value"].alias(out_col))
