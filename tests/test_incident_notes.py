"""Incident lines: valid ones come back, malformed ones are kept apart with their reason."""

from __future__ import annotations

import glob

from faultline.plans.telemetry import parse_incident_notes_job
from faultline.session import checkpoint_dir


def test_malformed_lines_are_quarantined_without_a_given_folder(spark, tmp_path):
    # lines made up for the test
    lines = [(1, "m", "10-12:1,3"), (2, "m", "57-:3"), (3, "m", "# a remark")]
    spark.createDataFrame(lines, "note_id long, machine_id string, line string").write.parquet(f"{tmp_path}/incident_notes.parquet")
    before = set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/incident_notes-*"))
    found = parse_incident_notes_job(spark, str(tmp_path)).collect()
    assert [(r.note_id, r.start_seq, r.end_seq, r.channels) for r in found] == [(1, 10, 12, ["channel_0", "channel_2"])]
    [out] = set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/incident_notes-*")) - before
    kept = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.note_id for r in kept] == [2] and all(r.reason for r in kept)
