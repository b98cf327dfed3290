"""Jobs over card payments: benchmark splits, the stand-in score, thresholds,
detection metrics and chart tables.

The stand-in score of a card row is the mean over v1..v28 of z squared, with z from
the mean and population std of all rows (a one-row statistics table, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.scoring import mean_squared_z
from faultline.operators import metrics, profiling
from faultline.operators.prepare import (
    binarize_label,
    holdout_split,
    normal_only,
    scaler_fit,
    select_features,
    stratified_split,
)
from faultline.operators.thresholds import (
    stddev_threshold_table,
    threshold_percentile,
    threshold_stddev,
    threshold_sweep,
    threshold_value,
)
from faultline.operators.quantiles import percentile_by
from faultline.session import materialize
from faultline.sources.cards import COMPONENTS, FEATURES, KEY, read_cards
from faultline.sources.tables import read_table

TEST_SHARE = 0.3
SEED = 42


def card_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_id, label and the stand-in score of every card row."""
    cards = read_cards(spark, data_dir)
    stats = scaler_fit(cards, COMPONENTS)
    scored = cards.crossJoin(F.broadcast(stats)).select(KEY, "label", mean_squared_z(COMPONENTS).alias("score"))
    return materialize(scored)


def p95_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows flagged above the interpolated 95th percentile of all scores."""
    return threshold_percentile(card_scores(spark, data_dir), "score", 95.0)


# ---------------------------------------------------------------- loading and splits

def load_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 70/30 holdout by class; elapsed time dropped; labels kept on test rows only."""
    cards = read_cards(spark, data_dir)
    split = stratified_split(cards, KEY, "class", TEST_SHARE, SEED)
    return split.select(KEY, "split", F.when(F.col("split") == "test", F.col("class")).cast("int").alias("label"),
                        *FEATURES)


def one_class_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud is the anomaly class; stratified 70/30 split; training keeps normal rows only."""
    cards = binarize_label(read_table(spark, data_dir, "card_payments"), "class", 1)
    split = stratified_split(cards, KEY, "label", TEST_SHARE, SEED)
    return (split.where((F.col("split") == "test") | (F.col("label") == 0))
            .select(KEY, "split", "label", *FEATURES))


def read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-only feature table: label kept if present, listed columns dropped when they exist."""
    df = read_table(spark, data_dir, "card_payments")
    return select_features(df, "class", ["elapsed_s", "Time"], key_cols=[KEY], strict=False)


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label with elapsed time removed; a missing named column is an error."""
    df = read_table(spark, data_dir, "card_payments")
    return select_features(df, "class", ["elapsed_s"], key_cols=[KEY], strict=True)


def binarize_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "card_payments")
    return binarize_label(df, "class", 1).select(KEY, "label")


def normal_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normal_only(read_cards(spark, data_dir)).select(KEY, *FEATURES)


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random 80/20 split with exactly ceil(0.2 n) test rows, fixed by seed and txn_id."""
    return holdout_split(read_table(spark, data_dir, "card_payments").select(KEY), KEY, 0.2, SEED)


# ---------------------------------------------------------------- thresholds

def clip_scores(spark: SparkSession, data_dir: str, bound: float = 2.0) -> DataFrame:
    """Scores cut to [-bound, bound]; null stays null."""
    s = card_scores(spark, data_dir)
    clipped = F.greatest(F.least(F.col("score"), F.lit(bound)), F.lit(-bound))
    return s.select(KEY, "score", F.when(F.col("score").isNotNull(), clipped).alias("clipped"))


def threshold_percentile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return p95_flags(spark, data_dir).select(KEY, "score", "threshold", "prediction")


def threshold_stddev_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_stddev(card_scores(spark, data_dir), "score", 3.0).select(KEY, "score", "threshold", "prediction")


def threshold_value_job(spark: SparkSession, data_dir: str, value: float | None = 3.0) -> DataFrame:
    return threshold_value(card_scores(spark, data_dir), "score", value).select(KEY, "score", "threshold", "prediction")


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_sweep(card_scores(spark, data_dir), "score", "label", [95, 97, 99])


# ---------------------------------------------------------------- metrics

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(p95_flags(spark, data_dir))


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.detection_metrics(p95_flags(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(p95_flags(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ranking_metrics(card_scores(spark, data_dir), "score", "label")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ranking_metrics(card_scores(spark, data_dir), "score", "label")


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.anomaly_rate(p95_flags(spark, data_dir))


def tag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tag_outcomes(p95_flags(spark, data_dir)).select(KEY, "score", "prediction", "label", "outcome")


def outcome_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.outcome_score_stats(metrics.tag_outcomes(p95_flags(spark, data_dir)))


def top_anomalies(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return metrics.top_n(card_scores(spark, data_dir), "score", KEY, n).select("rank", KEY, "score", "label")


def precision_at_n(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return metrics.precision_at_n(card_scores(spark, data_dir), "score", KEY, "label", n)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three flaggings of the same rows (p95, mean + 3 std, fixed 3.0) compared by
    weighted and anomaly-class metrics; one pass over the rows for all three."""
    s = card_scores(spark, data_dir)
    p95 = percentile_by(s, [], "score", 0.95, "t_p95")
    sd3 = stddev_threshold_table(s, "score", 3.0).withColumnRenamed("threshold", "t_sd3")
    j = s.crossJoin(F.broadcast(p95)).crossJoin(F.broadcast(sd3))
    models = F.array(
        F.struct(F.lit("p95").alias("model"), (F.col("score") > F.col("t_p95")).alias("_f")),
        F.struct(F.lit("stddev_3").alias("model"), (F.col("score") > F.col("t_sd3")).alias("_f")),
        F.struct(F.lit("value_3").alias("model"), (F.col("score") > F.lit(3.0)).alias("_f")))
    long = j.select("label", F.inline(models)).withColumn("prediction", F.coalesce("_f", F.lit(False)).cast("int"))
    rep = metrics.classification_report(long, by=["model"])
    pick = lambda name, col: F.max(F.when(F.col("class_name") == name, F.col(col)))
    return rep.groupBy("model").agg(
        pick("accuracy", "precision").alias("accuracy"),
        pick("weighted avg", "precision").alias("weighted_precision"),
        pick("weighted avg", "recall").alias("weighted_recall"),
        pick("weighted avg", "f1").alias("weighted_f1"),
        pick("1", "precision").alias("anomaly_precision"),
        pick("1", "recall").alias("anomaly_recall"),
        pick("1", "f1").alias("anomaly_f1"))


# ---------------------------------------------------------------- chart tables

def feature_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of amounts per label, each label over its own range."""
    cards = read_cards(spark, data_dir)
    return profiling.equal_width_histogram(cards, "amount", ["label"], bins).select("label", "bin", "lo", "hi", "count")


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Score distribution overall ('ALL') and per outcome, with counts and densities."""
    tagged = metrics.tag_outcomes(p95_flags(spark, data_dir))
    groups = tagged.select("score", F.explode(F.array(F.lit("ALL"), F.col("outcome"))).alias("outcome")) \
                   .where(F.col("outcome").isNotNull())
    return profiling.equal_width_histogram(groups, "score", ["outcome"], bins, density=True) \
        .select("outcome", "bin", "lo", "hi", "count", "density")
