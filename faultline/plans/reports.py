"""Recurring reports for operators: the nightly look at the fleet and the rig fault report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.columns import nan_to_null
from faultline.functions.scoring import mean_squared_z
from faultline.operators import rca
from faultline.operators.detectors.lof import fit_lof, score_lof
from faultline.operators.prepare import rows_without_nulls, scaler_fit, scaler_transform
from faultline.operators.quantiles import percentile_by
from faultline.operators.ranking import dense_position
from faultline.operators.rolling import trailing_stats
from faultline.operators.thresholds import threshold_percentile
from faultline.plans import telemetry as tel
from faultline.session import store_table
from faultline.sources import sensors
from faultline.sources.telemetry import CHANNELS

NIGHTLY_BY = ["machine_id", "day"]
RIG_BY = ["rig_id"]


def nightly_fleet_report(spark: SparkSession, data_dir: str, days: int = 7, percentile: float = 97.0) -> DataFrame:
    """For every machine and day with test readings: how many readings stand out against the
    ``days`` days before, and the channel that deviates most in them.

    Only earlier days enter a row, so a report never changes when later days arrive. Without
    readings in those days there is no score, no threshold and no flag.
    """
    readings = store_table(tel.clean_once(spark, data_dir)
                           .select("machine_id", F.to_date("ts").alias("day"), "split", *CHANNELS), "nightly_readings")
    stats = store_table(trailing_stats(readings, CHANNELS, ["machine_id"], "day", days), "nightly_stats")
    scored = store_table(tel.test_of(readings).join(stats, on=NIGHTLY_BY)
                         .select(*NIGHTLY_BY, *CHANNELS, mean_squared_z(CHANNELS).alias("score")), "nightly_scores")
    cut = store_table(percentile_by(scored, NIGHTLY_BY, "score", percentile / 100.0), "nightly_thresholds")
    flagged = scored.join(cut, on=NIGHTLY_BY).where(F.col("score") > F.col("threshold"))
    contrib = rca.contributions_wide(flagged, rca.floored_profile(stats, CHANNELS, NIGHTLY_BY), CHANNELS, NIGHTLY_BY)
    means = contrib.groupBy(*NIGHTLY_BY).agg(F.count(F.lit(1)).alias("n_flagged"),
                                             *[F.avg(c).alias(c) for c in CHANNELS])
    worst = means.select(*NIGHTLY_BY, "n_flagged", rca.largest_feature(CHANNELS).alias("top_feature"))
    return (scored.groupBy(*NIGHTLY_BY).agg(F.count(F.lit(1)).alias("n_readings"))
            .join(cut, on=NIGHTLY_BY, how="left").join(worst, on=NIGHTLY_BY, how="left")
            .select(*NIGHTLY_BY, "n_readings", "threshold", F.coalesce("n_flagged", F.lit(0)).alias("n_flagged"),
                    "top_feature"))


def rig_fault_report(spark: SparkSession, data_dir: str, k: int = 35, percentile: float = 97.0) -> DataFrame:
    """For every labelled rig fault: whether and how soon LOF flagged it, and the sensor that
    deviated most from the rig's training rows.

    A fault is a maximal run of test rows labelled 1; rows without a label don't split it. Rows
    with a missing sensor value are neither fitted nor flagged, but count for the sensors
    that they do have.
    """
    log = sensors.ingest_sensor_log(sensors.read_sensor_log(spark, data_dir))
    log = store_table(log.select("rig_id", "split", "seq", "datetime", "anomaly",
                                 *[nan_to_null(c).alias(c) for c in sensors.SENSORS]), "rig_log")
    train, test = (log.where(F.col("split") == s) for s in ("train", "test"))
    flags = _rig_flags(train, test, k, percentile)
    faults = store_table(_faults(test), "rig_faults")
    profile = rca.reference_profile(train, sensors.SENSORS, RIG_BY)
    rows = rca.contributions_wide(test.join(flags, on=["rig_id", "seq"], how="left"), profile, sensors.SENSORS, RIG_BY)
    during = rca.overlap_pairs(faults, rows.withColumn("_at", F.col("seq")), RIG_BY, ("start_seq", "end_seq"),
                               ("seq", "_at"))
    flagged_at = F.min(F.when(F.col("prediction") == 1, F.col("datetime")))
    delay = F.timestamp_diff("MICROSECOND", F.min("datetime"), flagged_at) / F.lit(1e6)
    means = during.groupBy("rig_id", "fault_id", "start_seq", "end_seq").agg(
        F.count_if(F.col("prediction") == 1).alias("n_flagged"), delay.alias("delay_s"),
        *[F.avg(c).alias(c) for c in sensors.SENSORS])
    return means.select("rig_id", "fault_id", "start_seq", "end_seq", "n_flagged", "delay_s",
                        rca.largest_feature(sensors.SENSORS).alias("top_sensor"))


def _rig_flags(train: DataFrame, test: DataFrame, k: int, percentile: float) -> DataFrame:
    """(rig_id, seq, prediction) of the complete test rows by local outlier factor."""
    fitted = rows_without_nulls(train, sensors.SENSORS)
    stats = scaler_fit(fitted, sensors.SENSORS, RIG_BY)
    enough = fitted.groupBy("rig_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("rig_id")
    scaled = [store_table(scaler_transform(rows.join(enough, on="rig_id", how="left_semi")
                                           .select("rig_id", "seq", *sensors.SENSORS), stats, sensors.SENSORS, RIG_BY),
                          "rig_scaled") for rows in (fitted, rows_without_nulls(test, sensors.SENSORS))]
    model, k_table = fit_lof(scaled[0], RIG_BY, "seq", sensors.SENSORS, k)
    scores = score_lof(scaled[1], scaled[0], store_table(model, "rig_model"), k_table, RIG_BY, "seq", "seq",
                       sensors.SENSORS, k)
    return threshold_percentile(store_table(scores, "rig_scores"), "anomaly_score", percentile, RIG_BY).select(
        "rig_id", "seq", "prediction")


def _faults(test: DataFrame) -> DataFrame:
    """Runs of rows labelled 1, found on the positions among labelled rows."""
    labelled = dense_position(test.where(F.col("anomaly").isNotNull()).select("rig_id", "seq", "anomaly"), RIG_BY,
                                  ["seq"], F.col("seq"), out_col="place")
    faulty = store_table(labelled.where(F.col("anomaly") == 1), "rig_faulty_rows")
    _, members = rca.anomaly_segments(faulty, RIG_BY, "place")
    return (faulty.join(members, on=["rig_id", "place"]).groupBy("rig_id", F.col("segment_id").alias("fault_id"))
            .agg(F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq")))
