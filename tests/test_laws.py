"""Laws of jobs whose exact rows are left open: sketch-based cut-offs, random splits,
the isolation forest and the autoencoder flags, on the regular tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from faultline.plans import autoencoder, cards, forest, telemetry


def test_card_splits_are_stratified_exact_and_stable(spark, sf001):
    a = cards.load_card_payments(spark, sf001)
    n = a.count()
    test = a.where(F.col("split") == "test")
    assert test.count() == math.ceil(0.3 * n)
    assert a.where((F.col("split") == "train") & F.col("label").isNotNull()).count() == 0
    classes = {r["class"]: r.n for r in spark.read.parquet(f"{sf001}/card_payments.parquet")
               .groupBy("class").agg(F.count("*").alias("n")).collect()}
    per = {r.label: r.n for r in test.groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert all(abs(per.get(c, 0) - 0.3 * k) < 1 for c, k in classes.items())
    again = cards.load_card_payments(spark, sf001)
    assert a.select("txn_id", "split").exceptAll(again.select("txn_id", "split")).count() == 0
    one = cards.one_class_benchmark(spark, sf001)
    assert one.where((F.col("split") == "train") & (F.col("label") == 1)).count() == 0


def test_forest_scores_follow_their_laws(spark, sf001):
    s = forest.forest_scores(spark, sf001)
    bad = s.where((F.col("s") <= 0) | (F.col("s") > 1)).count()
    assert bad == 0
    share = (s.where(F.col("split") == "train").groupBy("machine_id")
             .agg(F.avg((F.col("anomaly_score") > 0).cast("double")).alias("share")).collect())
    assert all(abs(r.share - 0.05) <= 0.01 for r in share)
    test = s.where(F.col("split") == "test").join(
        telemetry.test_of(telemetry.clean(spark, sf001)).select("machine_id", "seq", "ts"), on=["machine_id", "seq"])
    lab = test.join(telemetry.labels(spark, sf001), on=["machine_id", "ts"])
    means = {r.label: r.m for r in lab.where(F.col("label").isNotNull()).groupBy("label")
             .agg(F.avg("anomaly_score").alias("m")).collect()}
    assert means[1] > means[0]


def test_autoencoder_flags_above_mean_plus_three_std(spark, sf001):
    p = autoencoder.autoencoder_predict(spark, sf001)
    stats = p.groupBy("machine_id").agg((F.avg("score") + 3 * F.stddev_pop("score")).alias("t"))
    j = p.join(stats, on="machine_id")
    assert j.where((F.col("score") > F.col("t")).cast("int") != F.col("prediction")).count() == 0
    assert j.where(F.abs(F.col("threshold") - F.col("t")) > 1e-9).count() == 0
