"""Neighbour-based jobs: k-NN, local outlier factor per machine, its thresholds,
benchmark rows and root causes, and the data-only mode on card rows.

Detectors see clean readings without null channels, standardised per machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import metrics, rca
from faultline.operators.detectors.knn import knn_join, nearest_lists
from faultline.operators.detectors.lof import (
    DEFAULT_CUTOFF,
    fit_lof,
    limit_neighbours,
    lof_model,
    lof_scores,
    neighbour_count,
    score_lof,
)
from faultline.operators.prepare import rows_without_nulls, scaler_fit, scaler_transform
from faultline.operators.quantiles import percentile_by
from faultline.operators.thresholds import flag, orient_scores, stddev_threshold_table
from faultline.plans import telemetry as tel
from faultline.session import materialize, report, scratch_path, store_table
from faultline.sources.cards import FEATURES as CARD_FEATURES
from faultline.sources.cards import KEY as CARD_KEY
from faultline.sources.cards import read_cards
from faultline.sources.telemetry import CHANNELS

BY = ["machine_id"]


def scaled_inputs(readings: DataFrame, stats_on_complete_rows: bool = False) -> tuple[DataFrame, DataFrame]:
    """(train, test) readings without null channels, scaled with the machine's training
    mean and population std. Statistics come from all clean training values, or with
    ``stats_on_complete_rows`` only from the training rows that are kept."""
    train = rows_without_nulls(tel.train_of(readings), CHANNELS)
    test = rows_without_nulls(tel.test_of(readings), CHANNELS)
    stats = scaler_fit(train if stats_on_complete_rows else tel.train_of(readings), CHANNELS, BY)
    cols = ["machine_id", "seq", "ts", *CHANNELS]
    tr = scaler_transform(train.select(*cols), stats, CHANNELS, BY)
    te = scaler_transform(test.select(*cols), stats, CHANNELS, BY)
    return store_table(tr, "scaled_train"), store_table(te, "scaled_test")


def _lof_model(train: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    model, k_table = fit_lof(train, BY, "seq", CHANNELS, k)
    return materialize(model), k_table


# ---------------------------------------------------------------- jobs

def knn_join_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For each clean test reading, its k nearest training readings of the same machine."""
    train, test = scaled_inputs(tel.clean(spark, data_dir))
    nb = knn_join(test, train, BY, "seq", "seq", CHANNELS, k)
    return nb.select("machine_id", "seq", "rank", F.col("neighbor").alias("neighbor_seq"), "distance")


def lof_fit_job(spark: SparkSession, data_dir: str, k: int = 35) -> DataFrame:
    """k-distance, reachability density and outlier factor of each training reading."""
    train, _ = scaled_inputs(tel.clean(spark, data_dir))
    model, _ = _lof_model(train, k)
    return model.select("machine_id", "seq", "k_distance", "lrd", "lof")


def orient_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF's native score (negated factor, higher is more normal) turned so higher is worse."""
    model = lof_fit_job(spark, data_dir)
    raw = model.select("machine_id", "seq", (-F.col("lof")).alias("raw_score"))
    return orient_scores(raw, "raw_score", higher_is_anomalous=False)


def _contamination_flags(train: DataFrame, test: DataFrame, k: int, contamination: float) -> DataFrame:
    model, k_table = _lof_model(train, k)
    scores = score_lof(test, train, model, k_table, BY, "seq", "seq", CHANNELS, k)
    cutoff = percentile_by(model, BY, "lof", 1.0 - contamination, "cutoff")
    return (scores.join(cutoff, on=BY, how="left")
            .withColumn("prediction", flag("anomaly_score", "cutoff")))


def lof_contamination_predict(spark: SparkSession, data_dir: str, k: int = 20,
                              contamination: float = 0.01) -> DataFrame:
    """Test readings flagged above the machine's contamination cut-off of training LOF."""
    train, test = scaled_inputs(tel.clean(spark, data_dir))
    f = _contamination_flags(train, test, k, contamination)
    return f.select("machine_id", "seq", "anomaly_score", "cutoff", "prediction")


def lof_test_scores(spark: SparkSession, data_dir: str, k: int = 35, readings: DataFrame | None = None) -> DataFrame:
    """Per machine: LOF of each complete test reading against the training readings,
    flag above 1.5, and the reading's label. ``readings`` are the clean readings when
    the caller already has them."""
    readings = readings if readings is not None else tel.clean(spark, data_dir)
    train, test = scaled_inputs(readings, stats_on_complete_rows=True)
    model, k_table = _lof_model(train, k)
    scores = score_lof(test, train, model, k_table, BY, "seq", "seq", CHANNELS, k)
    keyed = scores.join(test.select("machine_id", "seq", "ts"), on=["machine_id", "seq"])
    lab = keyed.join(tel.labels(spark, data_dir), on=["machine_id", "ts"], how="left")
    return materialize(lab.withColumn("prediction", (F.col("anomaly_score") > DEFAULT_CUTOFF).cast("int")))


def lof_detector_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scale, fit LOF on training readings, score and flag test readings, attach labels.
    Readings with a null channel are written to a quarantine and the predictions are
    written partitioned by machine."""
    out = out_dir or scratch_path(spark, "lof_detector_run")
    readings = tel.clean(spark, data_dir)
    lof_quarantine(spark, data_dir, readings).write.mode("overwrite").parquet(f"{out}/quarantine")
    preds = lof_test_scores(spark, data_dir, readings=readings).select("machine_id", "seq", "anomaly_score",
                                                                       "prediction", "label")
    preds.write.mode("overwrite").partitionBy("machine_id").parquet(f"{out}/predictions")
    return preds


def lof_quarantine(spark: SparkSession, data_dir: str, readings: DataFrame | None = None) -> DataFrame:
    """Clean readings left out of LOF because a channel is null."""
    from faultline.operators.prepare import rows_with_nulls
    return rows_with_nulls(readings if readings is not None else tel.clean(spark, data_dir), CHANNELS)


RULES = ["default", "percentile_95", "percentile_97", "stddev_3"]


def lof_benchmark_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One leaderboard row per machine and threshold rule for the LOF scores, written as
    the leaderboard."""
    out = out_dir or scratch_path(spark, "lof_benchmark_grid")
    benchmark_board(lof_test_scores(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.parquet(f"{out}/leaderboard")


def benchmark_board(s: DataFrame) -> DataFrame:
    """The quality of every threshold rule per machine, from scores with labels. Each rule's
    cut-offs are computed on their own; a rule that fails gets rows without figures while the
    others go on."""
    rule_tables = [("default", lambda: s.select(*BY).distinct().withColumn("threshold_value",
                                                                            F.lit(None).cast("double"))),
                   ("percentile_95", lambda: percentile_by(s, BY, "anomaly_score", 0.95, "threshold_value")),
                   ("percentile_97", lambda: percentile_by(s, BY, "anomaly_score", 0.97, "threshold_value")),
                   ("stddev_3", lambda: stddev_threshold_table(s, "anomaly_score", 3.0, BY)
                    .withColumnRenamed("threshold", "threshold_value"))]
    parts, failed = [], {}
    for pos, (rule, make) in enumerate(rule_tables):
        try:
            t = materialize(make())
            parts.append(t.select(*BY, F.lit(pos).alias("position"), F.lit(rule).alias("rule"), "threshold_value"))
        except Exception as exc:  # a failing rule is recorded; the others still run
            failed[rule] = f"{type(exc).__name__}: {exc}"
    if failed:
        report("lof_benchmark_grid", **{f"failed_{k}": v for k, v in failed.items()})
    th = s.sparkSession.createDataFrame([], "machine_id string, position int, rule string, threshold_value double")
    for p in parts:
        th = th.unionByName(p)
    long = s.select("machine_id", "anomaly_score", "label").join(th, on=BY)
    cut = F.coalesce(F.col("threshold_value"), F.lit(DEFAULT_CUTOFF))
    long = long.withColumn("prediction", (F.col("anomaly_score") > cut).cast("int"))
    by = ["machine_id", "position", "rule", "threshold_value"]
    det = metrics.detection_metrics(long, by=by)  # rows without a label count nowhere
    rank = metrics.ranking_metrics(s.where(F.col("label").isNotNull()), "anomaly_score", "label", BY)
    board = (det.join(rank, on=BY, how="left")
             .select("machine_id", F.col("position").cast("int"), F.concat(F.lit("lof__"), F.col("rule")).alias("run_id"),
                     "threshold_value", "precision", "recall", "f1", "roc_auc", "pr_auc"))
    for pos, (rule, _) in enumerate(rule_tables):
        if rule in failed:
            board = board.unionByName(s.select(*BY).distinct().select(
                *BY, F.lit(pos).alias("position"), F.lit(f"lof__{rule}").alias("run_id")), allowMissingColumns=True)
    return board


def lof_incident_rca(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Segments of LOF flags per machine, their top causes, and incident matches."""
    readings = tel.clean(spark, data_dir)
    s = lof_test_scores(spark, data_dir, readings=readings)
    flagged = s.where(F.col("prediction") == 1).join(readings.select("machine_id", "seq", "split", *CHANNELS)
                                                    .where(F.col("split") == "test"), on=["machine_id", "seq"])
    prof = rca.reference_profile(tel.train_of(readings), CHANNELS, BY)
    segments, members = rca.anomaly_segments(flagged, BY)
    contrib = rca.contributions_wide(flagged.join(members, on=[*BY, "seq"]), prof, CHANNELS, BY)
    causes = rca.root_causes_by_segment(contrib, segments, CHANNELS, BY, top_k)
    m = rca.match_incidents(tel.incidents(spark, data_dir), causes, BY)
    return m.select("machine_id", "note_id", "start_seq", "end_seq", "matched_segment_id",
                    "predicted_top_features", "hit_at_k")


def neighbor_sweep(spark: SparkSession, data_dir: str, ks=(10, 20, 50), contamination: float = 0.01) -> DataFrame:
    """LOF quality per machine and neighbourhood size; one neighbour search at the largest k
    serves every k."""
    readings = tel.clean(spark, data_dir)
    train, test = scaled_inputs(readings)
    kmax = max(ks)
    n = train.groupBy(*BY).agg(F.count(F.lit(1)).alias("_n"))
    k_fit = n.select(*BY, F.explode(F.array(*[F.lit(k) for k in ks])).alias("k_param"), "_n") \
             .select(*BY, "k_param", F.greatest(F.lit(1), F.least(F.col("k_param"), F.col("_n") - 1))
                     .alias("n_neighbors"))
    k_fit = store_table(k_fit, "neighbour_counts")
    nb_train = store_table(nearest_lists(train, train, BY, "seq", "seq", CHANNELS, kmax, exclude_self=True), "train_neighbours")
    nb_test = store_table(nearest_lists(test, train, BY, "seq", "seq", CHANNELS, kmax), "test_neighbours")
    by_k = [*BY, "k_param"]
    model = materialize(lof_model(limit_neighbours(nb_train, k_fit, BY), by_k, "seq"))
    scores = lof_scores(limit_neighbours(nb_test, k_fit, BY), model, by_k, "seq")
    cutoff = percentile_by(model, by_k, "lof", 1.0 - contamination, "cutoff")
    keyed = (scores.join(cutoff, on=by_k, how="left").withColumn("prediction", flag("anomaly_score", "cutoff"))
             .join(test.select("machine_id", "seq", "ts"), on=["machine_id", "seq"])
             .join(tel.labels(spark, data_dir), on=["machine_id", "ts"], how="left"))
    keyed = materialize(keyed)
    labelled = F.col("label").isNotNull()
    det = metrics.detection_metrics(keyed, by=by_k)
    rate = keyed.groupBy(*by_k).agg(F.count_if(labelled & (F.col("prediction") == 1)).alias("n_flagged"))
    rank = metrics.ranking_metrics(keyed.where(labelled), "anomaly_score", "label", by_k)
    return (det.join(rank, on=by_k, how="left").join(rate, on=by_k, how="left")
            .select("machine_id", F.col("k_param").cast("int").alias("k"), "precision", "recall", "f1", "roc_auc",
                    "n_flagged"))


def lof_data_only(spark: SparkSession, data_dir: str, k: int = 35) -> DataFrame:
    """Fit and score LOF on the same unlabelled card rows (each row is its own nearest
    neighbour when scored); flag factors above 1.5."""
    cards = rows_without_nulls(read_cards(spark, data_dir), CARD_FEATURES).select(CARD_KEY, *CARD_FEATURES)
    cards = cards.withColumn("_g", F.lit(0))
    stats = scaler_fit(cards, CARD_FEATURES, ["_g"])
    scaled = store_table(scaler_transform(cards, stats, CARD_FEATURES, ["_g"]), "scaled_cards")
    k_fit = store_table(neighbour_count(scaled, ["_g"], k, exclude_self=True), "neighbour_counts")
    nb = store_table(nearest_lists(scaled, scaled, ["_g"], CARD_KEY, CARD_KEY, CARD_FEATURES, k + 1), "neighbours")
    own = F.array_position("neighbors", F.col(CARD_KEY)).cast("int")
    others = {c: F.when(own > 0, F.concat(F.slice(c, F.lit(1), own - 1), F.slice(c, own + 1, F.lit(k)))).otherwise(F.col(c))
              for c in ("neighbors", "distances")}
    fit_nb = limit_neighbours(nb.withColumns(others), k_fit, ["_g"])
    model = materialize(lof_model(fit_nb, ["_g"], CARD_KEY))
    scores = lof_scores(limit_neighbours(nb, k_fit, ["_g"]), model, ["_g"], CARD_KEY)
    return scores.select(CARD_KEY, "anomaly_score",
                         (F.col("anomaly_score") > DEFAULT_CUTOFF).cast("int").alias("prediction"))


def approx_lof_sampled(spark: SparkSession, data_dir: str, k: int = 20, sample_rows: int = 2048,
                       seed: int = 42) -> DataFrame:
    """LOF per machine against a seeded hash sample of at most ``sample_rows`` training
    readings, for series too large for exact neighbour search: the neighbour search per
    test reading then costs ``sample_rows`` distances instead of the series length. With
    fewer training readings than the sample size the result equals exact LOF."""
    from faultline.functions.columns import seeded_unit_hash
    from faultline.operators.ranking import dense_position
    train, test = scaled_inputs(tel.clean(spark, data_dir))
    # only keys are ranked; the few that are drawn are a file, whose size is known, so the readings need no shuffle
    keys = train.select("machine_id", "seq", seeded_unit_hash(seed, "machine_id", "seq").alias("_h"))
    ranked = dense_position(keys, BY, ["_h", "seq"], F.col("_h"), out_col="_r")
    drawn = store_table(ranked.where(F.col("_r") < sample_rows).select("machine_id", "seq"), "drawn_readings")
    sample = store_table(train.join(drawn, on=["machine_id", "seq"], how="left_semi"), "sample")
    model, k_table = _lof_model(sample, k)
    scores = score_lof(test, sample, model, k_table, BY, "seq", "seq", CHANNELS, k)
    n = sample.groupBy(*BY).agg(F.count(F.lit(1)).alias("sample_size"))
    return (scores.join(n, on=BY)
            .select("machine_id", "seq", "anomaly_score",
                    (F.col("anomaly_score") > DEFAULT_CUTOFF).cast("int").alias("prediction"), "sample_size"))
