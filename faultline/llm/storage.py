"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A stored table cuts the lineage: later steps read it again instead of computing it again,
also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from faultline.session import scratch_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh name and return the written table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with further columns, given as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
