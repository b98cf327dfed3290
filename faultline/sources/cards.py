"""Card payments: a labelled table turned into anomaly benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources.tables import read_table

COMPONENTS = [f"v{i}" for i in range(1, 29)]
FEATURES = COMPONENTS + ["amount"]
KEY = "txn_id"


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card row, repeats included, with ``label`` = class."""
    df = read_table(spark, data_dir, "card_payments")
    return df.withColumn("label", F.col("class").cast("int"))
