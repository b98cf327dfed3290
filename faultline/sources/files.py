"""Readers for delimited files as they come from data exports: headed feature tables,
labelled tables with a holdout, headerless per-machine channel files with parallel label
files, semicolon-separated sensor logs, and incident-note text files.

Headerless files carry meaning in line order. Spark reads a file in byte-range splits;
within a file the splits are ordered by their start offset and rows keep file order
inside a split, so ``(file, split start, increasing row id)`` recovers the line order,
and the line number is a two-level rank within the file (no whole-file sort in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.prepare import select_features, stratified_split
from faultline.operators.ranking import dense_position
from faultline.sources.telemetry import parse_incident_lines


def read_feature_csv(spark: SparkSession, path: str, label_col: str | None = None,
                     drop_columns: Sequence[str] = (), key_col: str | None = None) -> DataFrame:
    """A headed CSV as test-only data: features are every other column, numbers read as
    double; a listed label or drop column that does not exist is ignored."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    feats = [c for c in df.columns if c not in set(drop_columns) | {label_col, key_col}]
    df = df.select(*[F.col(c).cast("double").alias(c) if c in feats else F.col(c) for c in df.columns])
    return select_features(df, label_col, [c for c in drop_columns if c in df.columns],
                           key_cols=[key_col] if key_col else [], strict=False)


def read_labelled_csv(spark: SparkSession, path: str, key_col: str, label_col: str = "Class",
                      drop_columns: Sequence[str] = ("Time",), test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """A labelled CSV as a benchmark: stratified holdout by label (exact largest-remainder
    quotas, membership fixed by seed and key); anomalies stay in train and train labels
    are discarded. An explicitly empty drop list drops nothing."""
    df = read_feature_csv(spark, path, label_col, drop_columns, key_col)
    split = stratified_split(df, key_col, "label", test_size, seed)
    return split.withColumn("label", F.when(F.col("split") == "test", F.col("label")))


def _with_line_numbers(df: DataFrame, out_col: str = "seq") -> DataFrame:
    """Add ``series_id`` (the file name without extension) and the 0-based line number."""
    keyed = df.select("*", F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_row"))
    ranked = dense_position(keyed, ["_file"], ["_block", "_row"], F.col("_block"), out_col=out_col)
    series = F.regexp_replace(F.col("_file"), r"\.[^.]*$", "")
    return ranked.withColumn("series_id", series).drop("_file", "_block", "_row")


def read_channel_files(spark: SparkSession, train_path: str | None, test_path: str, labels_path: str | None = None,
                       names: Sequence[str] | None = None) -> tuple[DataFrame | None, DataFrame]:
    """Headerless comma-separated channel files, one file per machine, lines in time order.

    Returns ``(train, test)`` with ``series_id``, ``seq`` and ``channel_0..`` (or the given
    names); the test rows get ``label`` from the label files (same file names, one value
    per line). A label file whose length differs from its test file is an error.
    """
    def read(path: str) -> DataFrame:
        raw = spark.read.option("header", False).option("inferSchema", False).csv(path)
        cols = list(names) if names is not None else [f"channel_{i}" for i in range(len(raw.columns))]
        if len(cols) != len(raw.columns):
            raise ValueError(f"{len(cols)} names for {len(raw.columns)} columns")
        typed = raw.select(*[F.col(c).cast("double").alias(n) for c, n in zip(raw.columns, cols)])
        return _with_line_numbers(typed)

    test = read(test_path)
    train = read(train_path) if train_path else None
    if labels_path:
        lab = spark.read.option("header", False).csv(labels_path)
        lab = _with_line_numbers(lab.select(F.col(lab.columns[0]).cast("double").cast("int").alias("label")))
        counts = (test.groupBy("series_id").agg(F.count("*").alias("_n_rows"))
                  .join(lab.groupBy("series_id").agg(F.count("*").alias("_n_labels")), on="series_id", how="full"))
        bad = counts.where(~F.coalesce(F.col("_n_rows") == F.col("_n_labels"), F.lit(False))).limit(5).collect()
        if bad:
            raise ValueError(f"label files do not match their data files: {[r.asDict() for r in bad]}")
        test = test.join(lab, on=["series_id", "seq"], how="left")
    return train, test


def read_sensor_csv(spark: SparkSession, path: str, sep: str = ";", label_col: str = "anomaly",
                    changepoint_col: str = "changepoint", timestamp_col: str = "datetime",
                    require_label: bool = True) -> DataFrame:
    """Delimited sensor logs with a header: the timestamp parsed, the label (required in
    test files) and the optional changepoint cast to int through double, so '1.0' reads
    as 1; none of the three is a feature."""
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    if require_label and label_col not in raw.columns:
        raise ValueError(f"label column {label_col!r} not found")
    special = {label_col, changepoint_col, timestamp_col}
    out = [F.to_timestamp_ntz(F.col(timestamp_col)).alias(timestamp_col)]
    out += [F.col(c).cast("double").alias(c) for c in raw.columns if c not in special]
    for c in (label_col, changepoint_col):
        out.append((F.col(c) if c in raw.columns else F.lit(None)).cast("double").cast("int").alias(c))
    return raw.select(*out)


def read_incident_file(spark: SparkSession, path: str, machine_id: str) -> DataFrame:
    """An incident-note text file (``start-end:c1,c2`` per line) parsed like the note
    table; lines are numbered in file order as ``note_id``."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    numbered = _with_line_numbers(lines, out_col="note_id").drop("series_id")
    return parse_incident_lines(numbered.withColumn("machine_id", F.lit(machine_id)))
