"""Continuous jobs on made-up deliveries: the streaming cleaner and batch merges agree
with the batch cleaning, replays change nothing, and hourly counts follow corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from faultline.sources.telemetry import CleanTelemetry, clean_telemetry

T0 = dt.datetime(2026, 2, 10, 0, 0)
SCHEMA = ("reading_id long, machine_id string, ts timestamp_ntz, split string, channel_0 double, "
          "channel_1 double, ingested_at timestamp_ntz")


def _rows():
    # made-up deliveries: on time, re-delivered, corrected a day later, 70 hours late
    h = dt.timedelta(hours=1)
    return [
        (1, "m1", T0, "test", 0.1, 0.2, T0 + 0.1 * h),
        (1, "m1", T0, "test", 0.1, 0.2, T0 + 0.1 * h),
        (2, "m1", T0 + h, "test", 9.0, 9.0, T0 + 1.1 * h),
        (3, "m1", T0 + h, "test", 0.3, 0.1, T0 + 26 * h),
        (4, "m1", T0 + 2 * h, "test", float("nan"), 0.35, T0 + 72 * h),
        (5, "m2", T0, "train", 0.5, 0.5, T0 + 0.2 * h),
        (6, "m2", T0, "bogus", 0.5, 0.5, T0 + 0.2 * h),
        (7, "m1", T0 - 48 * h, "train", 0.2, 0.3, T0 - 47 * h),
        (8, "m1", T0 - 47 * h, "train", 0.4, 0.1, T0 - 46 * h),
        (9, "", T0, "train", 0.4, 0.1, T0 + 0.1 * h),
        (10, "", T0 + h, "train", 0.4, 0.1, T0 + 30 * h),
    ]


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    raw = spark.createDataFrame(_rows(), SCHEMA)
    day = F.to_date("ingested_at").cast("string")
    for d in sorted(r[0] for r in raw.select(day).distinct().collect()):
        raw.where(day == d).coalesce(1).write.parquet(str(root / f"day={d}"))
    return raw, str(root)


def test_clean_telemetry_keeps_exact_machine_ids(spark, deliveries, tmp_path):
    clean = clean_telemetry(deliveries[0])
    stored = CleanTelemetry(spark, str(tmp_path / "w"), rows_per_file=1)
    for _ in range(2):
        stored.add(deliveries[0], ["all"])
    back = stored.read()
    assert back.columns == clean.columns
    assert sorted(back.collect(), key=repr) == sorted(clean.collect(), key=repr)
    assert stored.quarantine.read().count() == 1
    assert back.where("machine_id = ''").count() == 2
