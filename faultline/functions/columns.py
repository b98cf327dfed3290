"""Small column helpers. Each returns a Column built from Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, passes through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def null_count(columns: Sequence[str]) -> Column:
    """Number of null cells among ``columns`` in a row, as int."""
    expr = F.lit(0)
    for c in columns:
        expr = expr + F.col(c).isNull().cast("int")
    return expr.cast("int")


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is zero or null."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if default is None else F.coalesce(out, F.lit(default))


def safe_scale(std: Column) -> Column:
    """A standard deviation usable as a divisor: 0 or null reads as 1."""
    return F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std)


def label_from_text(raw: str | Column) -> Column:
    """Text label to int: trimmed, read as a number; 1 or 0, anything else null."""
    trimmed = F.regexp_replace(col(raw), r"^\s+|\s+$", "")
    num = trimmed.try_cast("double")
    return F.when(num == 1.0, F.lit(1)).when(num == 0.0, F.lit(0)).otherwise(F.lit(None)).cast("int")


def seeded_unit_hash(seed: int, *keys: str | Column) -> Column:
    """A uniform value in [0, 1) that is a fixed function of the seed and the keys.

    Uses the 64-bit xxhash of (seed, keys); independent of partitioning and row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col(k) for k in keys])
    # keep 53 bits so the value is exactly representable as a double
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
