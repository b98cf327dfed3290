"""Server telemetry: raw deliveries to one clean, positioned reading per machine and instant.

Raw deliveries carry exact re-deliveries (same ``reading_id``), corrections (a new
``reading_id`` for the same ``(machine_id, ts)`` that arrives later), late arrivals,
null and NaN metric cells. Cleaning keeps, per ``(machine_id, ts)``, the row with the
latest ``ingested_at`` and then the highest ``reading_id``; NaN becomes null; ``seq``
is the 0-based rank of ``ts`` within ``(machine_id, split)``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import label_from_text, nan_to_null, null_count
from faultline.operators.ranking import dense_position
from faultline.sources.tables import read_table
from faultline.sources.versioned import VersionedTable

N_CHANNELS = 38
CHANNELS = [f"channel_{i}" for i in range(N_CHANNELS)]
KEY = ["machine_id", "ts"]
VALID_SPLITS = ["train", "test"]


def channel_columns(df: DataFrame) -> list[str]:
    """The metric columns of a telemetry frame, in channel-number order."""
    chans = [c for c in df.columns if c.startswith("channel_") and c[8:].isdigit()]
    return sorted(chans, key=lambda c: int(c[8:]))


def ts_micros(c: str = "ts"):
    """Microseconds of a TIMESTAMP_NTZ column; monotonic, used only for bucketing."""
    return F.unix_micros(F.col(c).cast("timestamp"))


def read_raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machine_telemetry")


def latest_versions(raw: DataFrame, key=KEY) -> DataFrame:
    """One row per key: the latest arrival, ties broken by the highest reading_id.

    A grouped ``max_by`` aggregates partially before the shuffle, so re-deliveries
    collapse map-side; no sort of whole machines is needed.
    """
    rest = [c for c in raw.columns if c not in key]
    return (raw.groupBy(*key)
            .agg(F.max_by(F.struct(*rest), F.struct("ingested_at", "reading_id")).alias("_r"))
            .select(*key, "_r.*"))


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Raw rows whose split is neither 'train' nor 'test' (exact comparison)."""
    return raw.where(~F.coalesce(F.col("split").isin(*VALID_SPLITS), F.lit(False))).withColumn(
        "reason", F.lit("invalid split"))


def clean_telemetry(raw: DataFrame, with_seq: bool = True, with_missing: bool = True,
                    rows_per_bucket: int = 200_000) -> DataFrame:
    """Clean readings: columns machine_id, split, [seq], ts, reading_id, channels,
    [n_missing], ingested_at. Rows with an invalid split are left out (see
    :func:`quarantined_readings`)."""
    chans = channel_columns(raw)
    valid = raw.where(F.col("split").isin(*VALID_SPLITS))
    latest = latest_versions(valid.select("machine_id", "ts", "split", "reading_id", *chans, "ingested_at"))
    cols = [F.col("machine_id"), F.col("split"), F.col("ts"), F.col("reading_id")]
    cols += [nan_to_null(c).alias(c) for c in chans]
    clean = latest.select(*cols, F.col("ingested_at"))
    if with_missing:
        clean = clean.withColumn("n_missing", null_count(chans))
    if with_seq:
        clean = dense_position(clean, ["machine_id", "split"], ["ts"], ts_micros("ts"),
                               out_col="seq", rows_per_bucket=rows_per_bucket)
    order = ["machine_id", "split"] + (["seq"] if with_seq else []) + ["ts", "reading_id"] + chans
    order += (["n_missing"] if with_missing else []) + ["ingested_at"]
    return clean.select(*order)


def machine_folder() -> Column:
    """The machine as a folder name. Folders can't tell an empty id from a missing one, so both
    share one; the exact ``machine_id`` is stored in the files."""
    return F.coalesce(F.expr("nullif(machine_id, '')"), F.lit("unnamed"))


class CleanTelemetry:
    """The clean table, partitioned by split and machine, with the rows of an invalid split beside it.

    Deliveries are added input by input. An input takes effect as a whole, and positions are counted
    anew for the machines that it holds. A long history is written by several tasks,
    ``rows_per_file`` readings each.
    """

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = 500_000):
        self.table = VersionedTable(spark, f"{path}/clean", ["split", "machine"])
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", ["input"])
        self.rows_per_file = rows_per_file

    def start_over(self) -> None:
        self.table.start_over()
        self.quarantine.start_over()

    def add(self, raw: DataFrame, inputs: Sequence[str]) -> None:
        """Take in raw rows, which are all the rows of the named ``inputs``."""
        name = hashlib.sha256("\n".join(sorted(inputs)).encode()).hexdigest()[:16]
        # after a stop between the two tables, the same rows replace each other in quarantine
        self.quarantine.update(quarantined_readings(raw).withColumn("input", F.lit(name)), DataFrame.distinct, inputs)
        raw = raw.select("machine_id", "ts", "split", "reading_id", *channel_columns(raw), "ingested_at")
        valid = raw.where(F.col("split").isin(*VALID_SPLITS)).withColumn("machine", machine_folder())
        self.table.update(valid, self._clean, inputs, match=["machine"])

    def _clean(self, rows: DataFrame) -> DataFrame:
        part = F.floor(F.col("seq") / self.rows_per_file)
        return (clean_telemetry(rows.drop("machine")).withColumn("machine", machine_folder())
                .repartition("split", "machine", part))

    def read(self) -> DataFrame:
        return self.table.read().drop("machine")


def delivered_files(raw: DataFrame) -> dict[str, str]:
    """The files behind ``raw``, oldest first: a name that changes with the content, and the path."""
    found = raw.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return {f"{path} {size} {time}": unquote(path) for path, size, time in
            found.orderBy("file_modification_time", "file_path").collect()}


# ---------------------------------------------------------------- labels

def clean_labels(labels_raw: DataFrame) -> DataFrame:
    """One label per (machine_id, ts): text parsed to 1/0/null; copies collapse."""
    return (labels_raw.select("machine_id", "ts", label_from_text("label_raw").alias("label"))
            .groupBy("machine_id", "ts").agg(F.max("label").alias("label")))


def label_alignment(test_readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Per machine: readings, label rows, labels without a reading and readings without a label."""
    r = test_readings.select("machine_id", "ts").withColumn("_has_r", F.lit(1))
    lab = labels.select("machine_id", "ts").withColumn("_has_l", F.lit(1))
    both = r.join(lab, on=["machine_id", "ts"], how="full")
    return (both.groupBy("machine_id")
            .agg(F.count_if(F.col("_has_r") == 1).alias("n_readings"),
                 F.count_if(F.col("_has_l") == 1).alias("n_labels"),
                 F.count_if(F.col("_has_r").isNull()).alias("n_labels_without_reading"),
                 F.count_if(F.col("_has_l").isNull()).alias("n_readings_without_label")))


def check_label_alignment(test_readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Fail when any machine's reading and label counts differ; returns the report."""
    report = label_alignment(test_readings, labels)
    bad = report.where(F.col("n_readings") != F.col("n_labels")).limit(5).collect()
    if bad:
        raise ValueError(f"labels do not line up with readings for machines: {[r.asDict() for r in bad]}")
    return report


# ---------------------------------------------------------------- incident notes

_VALID_NOTE = r"^[0-9]+-[0-9]+:\s*[0-9]+\s*(,\s*[0-9]+\s*)*$"


def parse_incident_lines(notes: DataFrame) -> DataFrame:
    """Classify every note line: status 'valid', 'skipped' or 'malformed' with a reason,
    and for valid lines start_seq, end_seq and channels (``channel_{c-1}``, written order,
    repeats dropped)."""
    line = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    skipped = line.isNull() | (line == "") | line.startswith("#")
    shaped = line.rlike(_VALID_NOTE)
    # get() gives null past the end, so lines without ':' or '-' (comments, junk) do not fail
    head = F.split(line, ":", 2)
    bounds = F.split(F.get(head, 0), "-", 2)
    start = F.get(bounds, 0).try_cast("long")
    end = F.get(bounds, 1).try_cast("long")
    items = F.transform(F.split(F.get(head, 1), ","),
                        lambda s: F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("long"))
    low_channel = F.exists(items, lambda c: c < 1)
    status = (F.when(skipped, F.lit("skipped"))
              .when(~shaped | start.isNull() | end.isNull()
                    | F.exists(items, lambda c: c.isNull()), F.lit("malformed"))
              .when(low_channel | (start > end), F.lit("malformed"))
              .otherwise(F.lit("valid")))
    reason = (F.when(skipped, F.lit(None))
              .when(~shaped, F.lit("not start-end:channels"))
              .when(start.isNull() | end.isNull() | F.exists(items, lambda c: c.isNull()),
                    F.lit("number out of range"))
              .when(low_channel, F.lit("channel number below 1"))
              .when(start > end, F.lit("start after end")))
    channels = F.array_distinct(F.transform(items, lambda c: F.concat(F.lit("channel_"), (c - 1).cast("string"))))
    return notes.select("note_id", "machine_id", "line", status.alias("status"), reason.alias("reason"),
                        start.alias("start_seq"), end.alias("end_seq"), channels.alias("channels"))


def parse_incident_notes(notes: DataFrame) -> DataFrame:
    """Valid incident lines as (note_id, machine_id, start_seq, end_seq, channels)."""
    return (parse_incident_lines(notes).where(F.col("status") == "valid")
            .select("note_id", "machine_id", "start_seq", "end_seq", "channels"))


def incident_quarantine(notes: DataFrame) -> DataFrame:
    """Malformed incident lines with their note_id and reason."""
    return (parse_incident_lines(notes).where(F.col("status") == "malformed")
            .select("note_id", "machine_id", "line", "reason"))


def incident_line_counts(notes: DataFrame) -> DataFrame:
    """One row: counts of valid, skipped and malformed lines."""
    p = parse_incident_lines(notes)
    return p.agg(*[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("valid", "skipped", "malformed")])
