"""Jobs over rig sensor logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.session import materialize, scratch_path
from faultline.sources import sensors


def ingest_sensor_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered, labelled sensor readings, written partitioned by split and read back;
    fails when a rig's test rows carry no label."""
    logs = materialize(sensors.ingest_sensor_log(sensors.read_sensor_log(spark, data_dir)))
    sensors.check_test_labels(logs)
    out = out_dir or scratch_path(spark, "sensor_logs")
    sensors.write_sensor_log(logs, out)
    return spark.read.schema(logs.schema).parquet(out).select(*logs.columns)


def sensor_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.sensor_dataset_summary(sensors.read_sensor_log(spark, data_dir))
