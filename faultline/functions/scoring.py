"""The mean squared z-score: a transparent stand-in anomaly score.

For a row and per-feature (mean, scale): mean over the features whose z is not
null of ((x - mean) / scale) ** 2; null when no feature has a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_squared_z(features: Sequence[str], mean_col: str = "{f}__mean",
                   scale_col: str = "{f}__scale") -> Column:
    total = F.lit(0.0)
    count = F.lit(0)
    for f in features:
        z = (F.col(f) - F.col(mean_col.format(f=f))) / F.col(scale_col.format(f=f))
        total = total + F.coalesce(z * z, F.lit(0.0))
        count = count + z.isNotNull().cast("int")
    return F.when(count > 0, total / count)
