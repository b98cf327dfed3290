"""Delimited-file readers: files written here are read back and compared with what was
written, including line order over several splits and label files of the wrong length."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from faultline.sources import files


def test_channel_files_keep_line_order_across_splits(spark, tmp_path):
    d_test, d_lab = tmp_path / "test", tmp_path / "labels"
    d_test.mkdir()
    d_lab.mkdir()
    n = 4000
    for m in ("machine-1", "machine-2"):
        with open(d_test / f"{m}.txt", "w") as f:
            for i in range(n):
                f.write(f"{i},{i * 0.5},{(i * 7) % 13}\n")
        with open(d_lab / f"{m}.txt", "w") as f:
            for i in range(n):
                f.write("1.0\n" if i % 100 == 0 else "0\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # many splits per file
    try:
        _, test = files.read_channel_files(spark, None, str(d_test), str(d_lab))
        rows = test.select("series_id", "seq", "channel_0", "label").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 2 * n
    assert all(r.seq == int(r.channel_0) for r in rows)
    assert all(r.label == (1 if r.seq % 100 == 0 else 0) for r in rows)


def test_label_file_of_wrong_length_fails(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "l").mkdir()
    (tmp_path / "t" / "m.txt").write_text("1,2\n3,4\n5,6\n")
    (tmp_path / "l" / "m.txt").write_text("0\n1\n")
    with pytest.raises(ValueError):
        files.read_channel_files(spark, None, str(tmp_path / "t"), str(tmp_path / "l"))


def test_labelled_csv_holdout(spark, tmp_path):
    p = tmp_path / "cards.csv"
    with open(p, "w") as f:
        f.write("id,Time,V1,V2,Amount,Class\n")
        for i in range(500):
            f.write(f"{i},{i},{i % 7},{i % 3},{i * 1.5},{1 if i % 50 == 0 else 0}\n")
    df = files.read_labelled_csv(spark, str(p), "id")
    assert "Time" not in df.columns and df.where(F.col("split") == "test").count() == math.ceil(0.3 * 500)
    assert df.where((F.col("split") == "train") & F.col("label").isNotNull()).count() == 0
    kept = files.read_labelled_csv(spark, str(p), "id", drop_columns=())
    assert "Time" in kept.columns


def test_sensor_csv_casts_labels_through_double(spark, tmp_path):
    p = tmp_path / "s.csv"
    p.write_text("datetime;a;b;anomaly;changepoint\n2026-02-03 00:00:00;1.5;2;1.0;0.0\n"
                 "2026-02-03 00:00:01;1.7;;0.0;1.0\n")
    rows = files.read_sensor_csv(spark, str(p)).orderBy("datetime").collect()
    assert [(r.anomaly, r.changepoint) for r in rows] == [(1, 0), (0, 1)] and rows[1].b is None
    q = tmp_path / "s2.csv"
    q.write_text("datetime;a;anomaly\n2026-02-03 00:00:00;1.5;1\n")
    assert files.read_sensor_csv(spark, str(q)).collect()[0].changepoint is None


def test_incident_file(spark, tmp_path):
    p = tmp_path / "notes.txt"
    p.write_text("10-12:1,3\n\n# a comment line\n57-:3\n 20-25 : 2 \n")
    rows = files.read_incident_file(spark, str(p), "m").orderBy("note_id").collect()
    valid = [(r.note_id, r.start_seq, r.end_seq, r.channels) for r in rows if r.status == "valid"]
    assert valid[0] == (0, 10, 12, ["channel_0", "channel_2"])
    assert [r.status for r in rows].count("malformed") >= 1
