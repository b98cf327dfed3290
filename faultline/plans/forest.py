"""Isolation-forest jobs: per-machine forests on telemetry and seed stability on cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import metrics
from faultline.operators.detectors.iforest import fit_forest, score_forest
from faultline.operators.prepare import holdout_split, rows_without_nulls
from faultline.operators.quantiles import percentile_by
from faultline.plans import telemetry as tel
from faultline.plans.neighbours import scaled_inputs
from faultline.session import materialize
from faultline.sources.cards import FEATURES as CARD_FEATURES
from faultline.sources.cards import KEY as CARD_KEY
from faultline.sources.cards import read_cards
from faultline.sources.telemetry import CHANNELS

BY = ["machine_id"]
N_TREES = 100
MAX_SAMPLES = 256
SEED = 42


def forest_offsets(train_scores: DataFrame, by, contamination: float | None) -> DataFrame:
    """The cut-off t per group: the (1 - contamination) quantile of training s, or 0.5."""
    if contamination is None:
        return train_scores.select(*by).distinct().withColumn("t", F.lit(0.5))
    return percentile_by(train_scores, by, "s", 1.0 - contamination, "t")


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node tables of 100 isolation trees per machine (256-row subsamples, seed 42)."""
    train, _ = scaled_inputs(tel.clean(spark, data_dir))
    nodes = fit_forest(train, BY, "seq", CHANNELS, N_TREES, MAX_SAMPLES, SEED)
    names = F.array(*[F.lit(c) for c in CHANNELS])
    return nodes.select(*BY, "tree", "node", F.when(F.col("feature") >= 0, names[F.col("feature")]).alias("feature"),
                        "threshold", "left", "right", "size", "depth", "sample_size")


def forest_scores(spark: SparkSession, data_dir: str, contamination: float | None = 0.05) -> DataFrame:
    """Test readings scored by their machine's forest: anomaly_score = s - t and the flag."""
    train, test = scaled_inputs(tel.clean(spark, data_dir))
    nodes = materialize(fit_forest(train, BY, "seq", CHANNELS, N_TREES, MAX_SAMPLES, SEED))
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    keyed = both.withColumn("_k", F.concat_ws(":", "split", F.col("seq").cast("string")))
    s = materialize(score_forest(keyed, nodes, BY, "_k", CHANNELS)
                    .withColumn("split", F.split("_k", ":")[0])
                    .withColumn("seq", F.split("_k", ":")[1].cast("long")).drop("_k"))
    t = forest_offsets(s.where(F.col("split") == "train"), BY, contamination)
    return (s.join(t, on=BY).withColumn("anomaly_score", F.col("s") - F.col("t"))
            .withColumn("prediction", (F.col("anomaly_score") > 0).cast("int")))


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test readings scored by the machine's forest, centred on its contamination cut-off."""
    s = forest_scores(spark, data_dir)
    return s.where(F.col("split") == "test").select("machine_id", "seq", "anomaly_score", "prediction")


def seed_stability(spark: SparkSession, data_dir: str, seeds=tuple(range(10)), contamination: float = 0.01) -> DataFrame:
    """Fit a card forest for each of several seeds in one job and score each row once for all, then
    describe each metric over seeds and grade the spread (std / mean of F1): under 3%
    good, 3-10% acceptable, otherwise review."""
    cards = rows_without_nulls(read_cards(spark, data_dir), CARD_FEATURES)
    split = materialize(holdout_split(cards.select(CARD_KEY, "label", *CARD_FEATURES), CARD_KEY, 0.3, 42))
    nodes = materialize(_fit_per_seed(split.where(F.col("split") == "train"), seeds))
    s = materialize(score_forest(split, nodes, ["seed"], CARD_KEY, CARD_FEATURES)
                    .join(split.select(CARD_KEY, "split", "label"), on=CARD_KEY))
    t = forest_offsets(s.where(F.col("split") == "train"), ["seed"], contamination)
    scored = (s.where(F.col("split") == "test").join(t, on="seed")
              .withColumn("anomaly_score", F.col("s") - F.col("t"))
              .withColumn("prediction", (F.col("anomaly_score") > 0).cast("int")))
    det = metrics.detection_metrics(scored, by=["seed"])
    auc = metrics.ranking_metrics(scored, "anomaly_score", "label", ["seed"])
    per_seed = det.join(auc, on="seed", how="left")
    names = ["precision", "recall", "f1", "roc_auc", "pr_auc"]
    long = per_seed.unpivot(["seed"], names, "metric", "value")
    desc = long.groupBy("metric").agg(F.count("value").alias("n_seeds"), F.avg("value").alias("mean"),
                                      F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                                      F.max("value").alias("max"))
    spread = F.when(F.col("mean") != 0, F.col("std") / F.col("mean"))
    grade = (F.when(spread.isNull(), F.lit(None)).when(spread < 0.03, "good").when(spread < 0.10, "acceptable")
             .otherwise("review"))
    return desc.select("metric", "n_seeds", "mean", "std", "min", "max", spread.alias("relative_spread"),
                       grade.alias("grade"))


def _fit_per_seed(train: DataFrame, seeds) -> DataFrame:
    """A forest for every seed, from one pass over the rows: the trees of one large forest, each of
    which has a random stream of its own, are dealt to the seeds."""
    trees = fit_forest(train.withColumn("all", F.lit(0)), ["all"], CARD_KEY, CARD_FEATURES, N_TREES * len(seeds), MAX_SAMPLES,
                       SEED)
    numbers = F.array(*[F.lit(int(s)) for s in seeds])
    return trees.withColumn("seed", F.get(numbers, F.floor(F.col("tree") / N_TREES).cast("int"))).drop("all")
