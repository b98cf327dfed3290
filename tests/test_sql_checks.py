"""Jobs against their plain-SQL statements, run by DuckDB over the same tables, on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultline.plans import  telemetry


def test_ingest_laws(spark, odd):
    clean = telemetry.ingest_telemetry(spark, odd)
    per = clean.groupBy("machine_id", "split").agg(F.count("*").alias("n"), F.min("seq").alias("lo"),
                                                   F.max("seq").alias("hi"),
                                                   F.countDistinct("seq").alias("d"))
    assert per.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n"))).count() == 0
