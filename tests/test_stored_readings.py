"""Clean readings are stored by columns, so a step reads only the channels that it needs."""

from __future__ import annotations

from datetime import datetime, timedelta

from faultline.plans import neighbours, telemetry
from faultline.sources.telemetry import CHANNELS


def test_a_step_reads_only_its_columns(spark, tmp_path, capsys):
    start = datetime(2026, 2, 2)
    rows = [(i, "m", start + timedelta(hours=i), "train" if i < 6 else "test", start + timedelta(days=9), *[float(i % 4 + c) for c in range(38)])
            for i in range(10)]
    names = ", ".join(f"{c} double" for c in CHANNELS)
    spark.createDataFrame(rows, "reading_id long, machine_id string, ts timestamp_ntz, split string, ingested_at timestamp_ntz, " + names) \
        .write.parquet(f"{tmp_path}/machine_telemetry.parquet")
    readings = telemetry.clean(spark, str(tmp_path))
    train, test = neighbours.scaled_inputs(readings)
    assert [df.count() for df in (readings, train, test)] == [10, 6, 4]
    for stored in (readings, train, test):
        capsys.readouterr()
        stored.select("machine_id", "channel_3").explain()
        assert "ReadSchema: struct<machine_id:string,channel_3:double>" in capsys.readouterr().out
