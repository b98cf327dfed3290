"""Jobs over server telemetry: cleaning, labels, scaling, the stand-in score and
root-cause analysis per machine.

The stand-in score of a clean test reading is the mean over its non-null channels of
z squared, with z from the machine's clean training mean and population std (0 or
null std reads as 1). A reading is flagged when its score exceeds the linearly
interpolated 95th percentile of its machine's test scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.scoring import mean_squared_z
from faultline.operators import profiling, rca
from faultline.operators.prepare import scaler_fit, scaler_long, scaler_transform
from faultline.operators.quantiles import approx_percentile_by
from faultline.operators.thresholds import threshold_percentile
from faultline.session import lasting_path, materialize, report, scratch_path, store_table
from faultline.sources.tables import read_table
from faultline.sources.telemetry import (
    CHANNELS,
    CleanTelemetry,
    check_label_alignment,
    clean_labels,
    clean_telemetry,
    delivered_files,
    incident_line_counts,
    incident_quarantine,
    parse_incident_notes,
    read_raw_telemetry,
)

BY = ["machine_id"]
TOP_K = 5


# ---------------------------------------------------------------- shared steps

def clean(spark: SparkSession, data_dir: str, with_seq: bool = True) -> DataFrame:
    """Clean readings, stored once per job by columns: they feed several stages, which read only the
    columns that they need."""
    readings = clean_telemetry(read_raw_telemetry(spark, data_dir), with_seq=with_seq, with_missing=False)
    return store_table(readings, "clean_readings")


def clean_once(spark: SparkSession, data_dir: str, channels: list[str] = CHANNELS) -> DataFrame:
    """Clean readings without positions for a job that reads them a single time: nothing is
    stored, and only the named channels are read."""
    raw = read_raw_telemetry(spark, data_dir).select("machine_id", "ts", "split", "reading_id", "ingested_at", *channels)
    return clean_telemetry(raw, with_seq=False, with_missing=False)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labels(read_table(spark, data_dir, "telemetry_labels"))


def train_of(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("split") == "train")


def train_values(readings: DataFrame) -> DataFrame:
    """All readings, with null channels outside the training split. Statistics over them
    describe the training values and still cover machines that have none."""
    is_train = F.col("split") == "train"
    return readings.select(*[c for c in readings.columns if c not in CHANNELS],
                           *[F.when(is_train, F.col(c)).alias(c) for c in CHANNELS])


def test_of(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("split") == "test")


def standin_score(test: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``score`` to ``test`` from the per-machine scaling statistics of ``reference``."""
    stats = scaler_fit(reference, CHANNELS, BY)
    keep = [F.col(c) for c in BY] + [F.col(f"{f}__{s}") for f in CHANNELS for s in ("mean", "scale")]
    j = test.join(stats.select(*keep), on=BY, how="left")
    return j.select(*test.columns, mean_squared_z(CHANNELS).alias("score"))


def scored_test(readings: DataFrame, *columns: str) -> DataFrame:
    """The named columns of the test readings with their ``score``, stored."""
    return materialize(standin_score(test_of(readings), train_of(readings)).select(*columns, "score"))


def flagged_test(readings: DataFrame, percentile: float = 95.0) -> DataFrame:
    """Keys, score, threshold and prediction of the test readings (stand-in detector). Their channels
    aren't stored again: :func:`channels_of` reads them for the flagged ones."""
    keys = [c for c in readings.columns if c in ("machine_id", "ts", "seq")]
    return materialize(threshold_percentile(scored_test(readings, *keys), "score", percentile, BY))


def channels_of(readings: DataFrame, flagged: DataFrame) -> DataFrame:
    """The flagged rows of ``flagged`` with their channels."""
    hits = flagged.where(F.col("prediction") == 1)
    return hits.join(test_of(readings).select("machine_id", "ts", *CHANNELS), on=["machine_id", "ts"])


def segments_and_causes(readings: DataFrame, flagged: DataFrame, profile: DataFrame,
                        top_k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """Segments of flagged readings and their top-k causes per machine."""
    segments, members = rca.anomaly_segments(flagged.where(F.col("prediction") == 1), BY)
    seg_rows = channels_of(readings, flagged).join(members, on=[*BY, "seq"])
    contrib = rca.contributions_wide(seg_rows, profile, CHANNELS, BY)
    return segments, rca.root_causes_by_segment(contrib, segments, CHANNELS, BY, top_k)


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_incident_notes(read_table(spark, data_dir, "incident_notes"))


# ---------------------------------------------------------------- ingestion

def ingest_telemetry(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     files_per_step: int = 1000) -> DataFrame:
    """One clean, positioned reading per machine and instant (see :mod:`faultline.sources.telemetry`).

    The clean table and the quarantined rows stay in ``out_dir``, by default a fixed folder for
    ``data_dir``. Delivered files are taken in ``files_per_step`` at a time, oldest first, and the table
    lists those it holds. After a stop, or once more files have arrived, a later call goes on with
    the files that are missing. If a file that was taken in has since changed or gone, all files
    are read again.
    """
    raw = read_raw_telemetry(spark, data_dir)
    clean_rows = CleanTelemetry(spark, out_dir or lasting_path(spark, "clean_telemetry", data_dir))
    files = delivered_files(raw)
    if clean_rows.table.inputs() - files.keys():
        clean_rows.start_over()
    missing = [name for name in files if name not in clean_rows.table.inputs()]
    for start in range(0, len(missing), files_per_step):
        step = missing[start:start + files_per_step]
        clean_rows.add(spark.read.schema(raw.schema).parquet(*[files[name] for name in step]), step)
    return clean_rows.read() if files else clean_telemetry(raw)


def attach_telemetry_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean test reading with its label; fails when a machine's labels and
    readings do not line up."""
    test = test_of(clean(spark, data_dir)).select("machine_id", "seq", "ts")
    lab = labels(spark, data_dir)
    check_label_alignment(test, lab)
    return test.join(lab, on=["machine_id", "ts"], how="left").select("machine_id", "seq", "ts", "label")


def telemetry_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: feature count, clean train and test readings, labelled anomalies, unlabelled."""
    readings = clean_once(spark, data_dir, []).select("machine_id", "split", "ts")
    j = readings.join(labels(spark, data_dir), on=["machine_id", "ts"], how="left")
    is_test = F.col("split") == "test"
    return j.groupBy("machine_id").agg(
        F.lit(len(CHANNELS)).alias("n_features"),
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & (F.col("label") == 1)).alias("n_anomalies"),
        F.count_if(is_test & F.col("label").isNull()).alias("n_unlabelled"))


def corrections_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings corrected after delivery: versions, first and final version, largest change."""
    raw = read_raw_telemetry(spark, data_dir)
    order = F.struct("ingested_at", "reading_id")
    vals = F.struct(*[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in CHANNELS])
    per_key = raw.groupBy("machine_id", "ts").agg(
        F.count_distinct("reading_id").alias("n_versions"),
        F.min_by(F.struct(F.col("reading_id").alias("id"), vals.alias("v")), order).alias("_first"),
        F.max_by(F.struct(F.col("reading_id").alias("id"), vals.alias("v")), order).alias("_final"))
    changes = [F.abs(F.col(f"_final.v.{c}") - F.col(f"_first.v.{c}")) for c in CHANNELS]
    return (per_key.where(F.col("n_versions") >= 2)
            .select("machine_id", "ts", "n_versions", F.col("_first.id").alias("first_reading_id"),
                    F.col("_final.id").alias("final_reading_id"), F.greatest(*changes).alias("max_abs_change")))


# ---------------------------------------------------------------- scaling and validation

def scaler_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and channel: n, mean and population std (1 when 0 or no values) of clean train values."""
    stats = scaler_fit(train_values(clean_once(spark, data_dir)), CHANNELS, BY)
    return scaler_long(stats, CHANNELS, BY).select("machine_id", "feature", "mean", "scale", "n")


def scaler_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading standardised with its machine's training statistics."""
    readings = clean(spark, data_dir)
    stats = scaler_fit(train_values(readings), CHANNELS, BY)
    return scaler_transform(readings.select("machine_id", "split", "seq", *CHANNELS), stats, CHANNELS, BY)


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: readings per split, test readings with a null channel, channels
    constant (or empty) in training."""
    readings = clean_once(spark, data_dir)
    any_null = F.lit(False)
    for c in CHANNELS:
        any_null = any_null | F.col(c).isNull()
    is_train = F.col("split") == "train"
    aggs = [F.count_if(is_train).alias("n_train"), F.count_if(~is_train).alias("n_test"),
            F.count_if(~is_train & any_null).alias("n_test_null_rows")]
    for c in CHANNELS:
        tv = F.when(is_train, F.col(c))
        aggs += [F.min(tv).alias(f"{c}__min"), F.max(tv).alias(f"{c}__max")]
    agg = readings.groupBy("machine_id").agg(*aggs)
    const = [F.when(F.col(f"{c}__min").isNull() | (F.col(f"{c}__min") == F.col(f"{c}__max")), F.lit(c))
             for c in CHANNELS]
    return agg.select("machine_id", "n_train", "n_test", "n_test_null_rows",
                      F.filter(F.array(*const), lambda x: x.isNotNull()).alias("constant_channels"))


# ---------------------------------------------------------------- stand-in detector

def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test readings the stand-in detector flags, with their scores."""
    f = threshold_percentile(scored_test(clean(spark, data_dir), "machine_id", "seq"), "score", 95.0, BY)
    return f.where(F.col("prediction") == 1).select("machine_id", "seq", "score")


def approx_threshold_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, a one-pass sketch estimate of the 95th-percentile cut-off (rank error
    at most 0.5% of n) and the number of scores strictly above it."""
    readings = clean(spark, data_dir, with_seq=False)
    scored = scored_test(readings, "machine_id")
    t = approx_percentile_by(scored, BY, "score", 0.95, rel_error=0.005)
    return (scored.join(t, on=BY).groupBy("machine_id", "threshold")
            .agg(F.count_if(F.col("score") > F.col("threshold")).alias("n_flagged")))


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and test position: score, flag, label and a marker of true and predicted anomalies."""
    f = threshold_percentile(scored_test(clean(spark, data_dir), "machine_id", "seq", "ts"), "score", 95.0, BY)
    j = f.join(labels(spark, data_dir), on=["machine_id", "ts"], how="left")
    return profiling.score_timeline(j, ["machine_id", "seq"])


def inference_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-cause baseline without training data: predicted-normal test readings when
    there are enough of them, else all test readings."""
    test = test_of(clean(spark, data_dir, with_seq=False))
    scored = materialize(standin_score(test, test))
    flagged = threshold_percentile(scored, "score", 95.0, BY)
    return rca.inference_baseline(flagged, BY)


# ---------------------------------------------------------------- root causes

def reference_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and channel: training mean and floored sample std."""
    prof = rca.reference_profile(train_values(clean_once(spark, data_dir)), CHANNELS, BY)
    return rca.profile_long(prof, CHANNELS, BY)


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test reading and channel: abs(x - mean) / floored std against the training profile."""
    readings = clean(spark, data_dir)
    prof = rca.reference_profile(train_of(readings), CHANNELS, BY)
    test = test_of(readings).select("machine_id", "seq", *CHANNELS)
    wide = rca.contributions_wide(test, prof, CHANNELS, BY)
    return rca.unpivot_features(wide, ["machine_id", "seq"], CHANNELS, "contribution")


def root_causes_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, the top five channels by mean contribution over flagged test readings."""
    readings = clean(spark, data_dir, with_seq=False)
    prof = rca.reference_profile(train_of(readings), CHANNELS, BY)
    flagged = flagged_test(readings)
    contrib = rca.contributions_wide(channels_of(readings, flagged), prof, CHANNELS, BY)
    return rca.root_causes_global(contrib, flagged, CHANNELS, BY, TOP_K) \
        .select("machine_id", "rank", "feature", "contribution_score")


def anomaly_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, maximal runs of consecutive flagged test positions."""
    f = flagged_test(clean(spark, data_dir))
    segments, _ = rca.anomaly_segments(f.where(F.col("prediction") == 1), BY)
    return segments


def root_causes_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five channels by mean contribution within each anomaly segment."""
    readings = clean(spark, data_dir)
    prof = rca.reference_profile(train_of(readings), CHANNELS, BY)
    _, causes = segments_and_causes(readings, flagged_test(readings), prof)
    return causes


def match_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known incident matched to its earliest overlapping segment, with a hit flag."""
    readings = clean(spark, data_dir)
    prof = rca.reference_profile(train_of(readings), CHANNELS, BY)
    _, causes = segments_and_causes(readings, flagged_test(readings), prof)
    return rca.match_incidents(incidents(spark, data_dir), causes, BY)


def rca_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all known incidents whose matched segment names a true channel in its top five."""
    return rca.rca_hit_rate(match_incidents(spark, data_dir))


def deviation_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged true-positive reading and level 3, 5, 10: channels with abs(z) at or above it."""
    readings = clean(spark, data_dir)
    stats = rca.raw_stats(train_of(readings), CHANNELS, BY)
    f = channels_of(readings, flagged_test(readings))
    tp = f.join(labels(spark, data_dir), on=["machine_id", "ts"]).where(F.col("label") == 1)
    return rca.deviation_exceedances(tp, stats, CHANNELS, ["machine_id", "seq"], BY)


def dominant_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flagged test reading, the channel with the largest absolute z-score."""
    readings = clean(spark, data_dir)
    stats = rca.raw_stats(train_of(readings), CHANNELS, BY)
    f = channels_of(readings, flagged_test(readings))
    return rca.dominant_feature(f, stats, CHANNELS, ["machine_id", "seq"], BY)


def dominant_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each channel is the dominant one among a machine's flagged readings."""
    d = dominant_feature(spark, data_dir)
    return d.where(F.col("feature").isNotNull()).groupBy("machine_id", "feature").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- profiling

def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and channel over clean train values: count, mean, sample std, min, quartiles, max."""
    train = train_values(clean(spark, data_dir, with_seq=False)).select("machine_id", *CHANNELS)
    return profiling.describe_features(train, CHANNELS, BY)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and channel, PSI of test against train over ten train quantile bins."""
    readings = clean(spark, data_dir, with_seq=False).select("machine_id", "split", *CHANNELS)
    long = readings.unpivot(["machine_id", "split"], CHANNELS, "feature", "value")
    return profiling.population_stability(long, ["machine_id", "feature"], "split", "train", "test", bins=10)


def parse_incident_notes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid known-incident lines as intervals of test positions with their channels;
    malformed lines are written to a quarantine with their note_id and reason, and the
    counts of valid, skipped and malformed lines are reported."""
    notes = read_table(spark, data_dir, "incident_notes")
    out = out_dir or scratch_path(spark, "incident_notes")
    incident_quarantine(notes).write.mode("overwrite").parquet(f"{out}/quarantine")
    report("parse_incident_notes", **incident_line_counts(notes).collect()[0].asDict())
    return parse_incident_notes(notes)


def ground_truth_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, whether incident notes and anomaly labels agree, to be read before hit
    rates and F1 are trusted."""
    raw = read_raw_telemetry(spark, data_dir).select("machine_id", "ts", "split", "reading_id", "ingested_at")
    test = test_of(clean_telemetry(raw, with_missing=False)).select("machine_id", "seq", "ts")
    labelled = test.join(labels(spark, data_dir), on=["machine_id", "ts"], how="left")
    return rca.audit_incidents(materialize(labelled.select("machine_id", "seq", "label")), incidents(spark, data_dir)
                               .select("machine_id", "start_seq", "end_seq"), BY)
