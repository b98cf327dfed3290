"""Jobs that are stopped while they publish, and go on later, end like unbroken ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultline.plans import telemetry
from faultline.sources.telemetry import clean_telemetry
from faultline.sources.versioned import Manifests, VersionedTable, current_folder, publish_folder
from tests.test_streams import SCHEMA, _rows

OLD = "reading_id < 5"


@pytest.fixture
def stop_at(monkeypatch):
    """Break the n-th publication, after its data has been written."""
    put = Manifests.put

    def plan(n: int) -> None:
        calls = []

        def broken(self, content):
            calls.append(content)
            if len(calls) == n:
                raise RuntimeError("stopped")
            put(self, content)

        monkeypatch.setattr(Manifests, "put", broken)

    yield plan


def deliver(raw, folder, name):
    raw.coalesce(1).write.mode("append").parquet(f"{folder}/machine_telemetry.parquet/delivery={name}")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("stop", [2, 3, 4, 5])
def test_ingestion_goes_on_after_a_stop(spark, tmp_path, stop_at, monkeypatch, stop):
    raw = spark.createDataFrame(_rows(), SCHEMA)
    for name, rule in (("1", OLD), ("2", f"NOT ({OLD}) AND reading_id < 7"), ("3", "reading_id >= 7")):
        deliver(raw.where(rule), tmp_path, name)
    out = str(tmp_path / "out")
    stop_at(stop)
    with pytest.raises(RuntimeError, match="stopped"):
        telemetry.ingest_telemetry(spark, str(tmp_path), out, files_per_step=1)
    monkeypatch.undo()
    taken = len(VersionedTable(spark, f"{out}/clean", ["split", "machine"]).inputs())
    assert taken == (stop - 1) // 2
    added = []
    add = telemetry.CleanTelemetry.add
    monkeypatch.setattr(telemetry.CleanTelemetry, "add", lambda self, rows, inputs: added.extend(inputs) or add(self, rows, inputs))
    got = telemetry.ingest_telemetry(spark, str(tmp_path), out, files_per_step=1)
    assert len(added) == 3 - taken
    want = clean_telemetry(raw)
    assert got.columns == want.columns
    assert rows_of(got) == rows_of(want)
    quarantine = VersionedTable(spark, f"{out}/quarantine", ["input"]).read()
    assert [r["reading_id"] for r in quarantine.collect()] == [6]


def test_ingestion_takes_in_new_files_and_notices_changed_ones(spark, tmp_path):
    raw = spark.createDataFrame(_rows(), SCHEMA)
    out = str(tmp_path / "out")
    deliver(raw.where(OLD), tmp_path / "a", "1")
    assert rows_of(telemetry.ingest_telemetry(spark, str(tmp_path / "a"), out)) == rows_of(clean_telemetry(raw.where(OLD)))
    deliver(raw.where(f"NOT ({OLD})"), tmp_path / "a", "2")
    assert rows_of(telemetry.ingest_telemetry(spark, str(tmp_path / "a"), out)) == rows_of(clean_telemetry(raw))
    # another source: the files taken in before are gone, and so are their rows
    deliver(raw.where("machine_id = 'm1'"), tmp_path / "b", "1")
    got = telemetry.ingest_telemetry(spark, str(tmp_path / "b"), out)
    assert rows_of(got) == rows_of(clean_telemetry(raw.where("machine_id = 'm1'")))


def test_folder_stays_in_force_until_the_next_is_complete(spark, tmp_path):
    path = str(tmp_path / "runs")
    first = publish_folder(spark, path, lambda folder: spark.range(3).write.parquet(f"{folder}/a"))

    def broken(folder: str) -> None:
        spark.range(9).write.parquet(f"{folder}/a")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish_folder(spark, path, broken)
    assert current_folder(spark, path) == first
    assert spark.read.parquet(f"{first}/a").agg(F.count("*")).first()[0] == 3
