"""Column expressions shared across jobs (all JVM-side built-ins)."""

from faultline.functions.columns import (
    label_from_text,
    nan_to_null,
    null_count,
    safe_div,
    safe_scale,
    seeded_unit_hash,
)
from faultline.functions.scoring import mean_squared_z

__all__ = [
    "label_from_text",
    "mean_squared_z",
    "nan_to_null",
    "null_count",
    "safe_div",
    "safe_scale",
    "seeded_unit_hash",
]
