"""Rig sensor logs: one reading per second within a run, with fault labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.ranking import dense_position
from faultline.sources.tables import read_table

SENSORS = ["accel_1_rms", "accel_2_rms", "current", "pressure", "temperature", "thermocouple", "voltage",
           "flow_rate"]
NON_FEATURES = ["datetime", "anomaly", "changepoint"]


def read_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_log")


def ingest_sensor_log(raw: DataFrame, label_col: str = "anomaly", changepoint_col: str = "changepoint",
                      time_col: str = "datetime") -> DataFrame:
    """Every input row (repeats kept) with ``seq``: the 0-based rank within (rig_id, split)
    by time, then log_id. Labels become int (1.0 -> 1, 0.0 -> 0, null stays null); time,
    label and changepoint are never features."""
    cp = F.col(changepoint_col) if changepoint_col in raw.columns else F.lit(None)
    base = raw.select("log_id", "rig_id", "split", time_col, *SENSORS,
                      F.col(label_col).cast("double").cast("int").alias("anomaly"),
                      cp.cast("double").cast("int").alias("changepoint"))
    ranked = dense_position(base, ["rig_id", "split"], [time_col, "log_id"],
                            F.unix_micros(F.col(time_col).cast("timestamp")), out_col="seq")
    return ranked.select("log_id", "rig_id", "split", "seq", time_col, *SENSORS, "anomaly", "changepoint")


def check_test_labels(logs: DataFrame) -> None:
    """Fail when a rig has test rows but no anomaly value at all."""
    bad = (logs.where(F.col("split") == "test").groupBy("rig_id")
           .agg(F.count("anomaly").alias("n")).where(F.col("n") == 0).limit(5).collect())
    if bad:
        raise ValueError(f"rigs with test rows but no anomaly labels: {[r.rig_id for r in bad]}")


def write_sensor_log(logs: DataFrame, path: str) -> None:
    logs.write.mode("overwrite").partitionBy("split").parquet(path)


def sensor_dataset_summary(raw: DataFrame) -> DataFrame:
    """Per rig run: feature count, train and test rows, anomalies and changepoints in test
    (changepoints null when the rig never records them)."""
    test = F.col("split") == "test"
    return raw.groupBy("rig_id").agg(
        F.lit(len(SENSORS)).alias("n_features"),
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(test).alias("n_test"),
        F.count_if(test & (F.col("anomaly") == 1.0)).alias("n_anomalies"),
        F.when(F.count("changepoint") > 0, F.count_if(test & (F.col("changepoint") == 1.0)))
        .alias("n_changepoints"))
