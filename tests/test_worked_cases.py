"""Small hand-worked cases: scaling, profile and root causes, thresholds, metrics, PSI,
histograms and splits. Inputs are built here; expected values follow from the
formulas and were worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from faultline.operators import metrics, rca
from faultline.operators.prepare import holdout_split, name_channels, scaler_fit, stratified_split
from faultline.operators.thresholds import threshold_percentile, threshold_stddev, threshold_value

FEATS = ["channel_0", "channel_1", "channel_2"]
TRAIN = [(1.0, 10.0, 7.0), (2.0, 20.0, 7.0), (3.0, 30.0, 7.0), (4.0, 40.0, 7.0), (5.0, 50.0, 7.0)]
TEST = [(3.0, 30.0, 7.0), (9.0, 30.0, 7.0), (12.0, 60.0, 7.0), (3.0, 30.0, 7.0), (3.0, 30.0, 7.0), (3.0, 40.0, 19.0)]
PRED = [0, 1, 1, 0, 0, 1]


@pytest.fixture(scope="module")
def frames(spark):
    train = spark.createDataFrame([("m", *r) for r in TRAIN], "machine_id string, channel_0 double, "
                                  "channel_1 double, channel_2 double")
    test = spark.createDataFrame([("m", i, *r, p) for i, (r, p) in enumerate(zip(TEST, PRED))],
                                 "machine_id string, seq long, channel_0 double, channel_1 double, "
                                 "channel_2 double, prediction int")
    return train, test


def test_scaler_uses_population_std_and_unit_scale_for_constants(frames):
    train, _ = frames
    row = scaler_fit(train, FEATS, ["machine_id"]).collect()[0]
    assert row["channel_0__scale"] == pytest.approx(1.414214, abs=1e-6)
    assert row["channel_1__scale"] == pytest.approx(14.142136, abs=1e-6)
    assert row["channel_2__scale"] == 1.0


def test_reference_profile_floors_small_stds(frames):
    train, _ = frames
    prof = rca.reference_profile(train, FEATS, ["machine_id"]).collect()[0]
    assert prof["channel_0__std"] == pytest.approx(3.004164, abs=1e-6)
    assert prof["channel_1__std"] == pytest.approx(15.811388, abs=1e-6)
    assert prof["channel_2__std"] == pytest.approx(3.004164, abs=1e-6)


def _causes(frames, top_k):
    train, test = frames
    prof = rca.reference_profile(train, FEATS, ["machine_id"])
    flagged = test.where(F.col("prediction") == 1)
    contrib = rca.contributions_wide(flagged, prof, FEATS, ["machine_id"])
    segments, members = rca.anomaly_segments(flagged, ["machine_id"])
    seg_contrib = contrib.join(members, on=["machine_id", "seq"])
    return contrib, segments, rca.root_causes_by_segment(seg_contrib, segments, FEATS, ["machine_id"], top_k)


def test_global_and_segment_rankings(frames):
    train, test = frames
    contrib, segments, causes = _causes(frames, 5)
    glob = rca.root_causes_global(contrib, test, FEATS, ["machine_id"], 5).orderBy("rank").collect()
    assert [(r.feature, round(r.contribution_score, 6)) for r in glob] == [
        ("channel_0", 1.664357), ("channel_2", 1.331485), ("channel_1", 0.843274)]
    segs = sorted((r.segment_id, r.start_seq, r.end_seq) for r in segments.collect())
    assert segs == [(0, 1, 2), (1, 5, 5)]
    got = {(r.segment_id, r.rank): (r.feature, round(r.contribution_score, 6)) for r in causes.collect()}
    assert got[(0, 1)] == ("channel_0", 2.496535) and got[(0, 2)] == ("channel_1", 0.948683)
    assert got[(0, 3)] == ("channel_2", 0.0)
    assert got[(1, 1)] == ("channel_2", 3.994456) and got[(1, 3)] == ("channel_0", 0.0)


def test_no_flags_give_the_sentinel_row(frames, spark):
    train, test = frames
    prof = rca.reference_profile(train, FEATS, ["machine_id"])
    none = rca.contributions_wide(test.where(F.lit(False)), prof, FEATS, ["machine_id"])
    rows = rca.root_causes_global(none, test, FEATS, ["machine_id"], 5).collect()
    assert [(r.rank, r.feature, r.contribution_score) for r in rows] == [(1, "none", 0.0)]


def test_incident_matching_takes_the_earliest_segment(frames, spark):
    _, _, causes = _causes(frames, 1)
    incidents = spark.createDataFrame(
        [(1, "m", 0, 1, ["channel_0"]), (2, "m", 2, 5, ["channel_2"]), (3, "m", 3, 4, ["channel_1"])],
        "note_id long, machine_id string, start_seq long, end_seq long, channels array<string>")
    m = {r.note_id: r for r in rca.match_incidents(incidents, causes, ["machine_id"]).collect()}
    assert (m[1].matched_segment_id, m[1].hit_at_k) == (0, True)
    assert (m[2].matched_segment_id, m[2].hit_at_k) == (0, False)
    assert (m[3].matched_segment_id, m[3].predicted_top_features, m[3].hit_at_k) == (None, [], False)
    rate = rca.rca_hit_rate(rca.match_incidents(incidents, causes, ["machine_id"])).collect()[0]
    assert rate.hit_rate == pytest.approx(1 / 3) and rate.n_matched == 2 and rate.n_incidents == 3


def test_threshold_rules(spark):
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate([1, 2, 4, 10])], "id long, score double")
    p = threshold_percentile(df, "score", 95.0).collect()
    assert p[0].threshold == pytest.approx(9.1) and sum(r.prediction for r in p) == 1
    s1 = threshold_stddev(df, "score", 1.0).collect()
    assert s1[0].threshold == pytest.approx(7.741060, abs=1e-6) and sum(r.prediction for r in s1) == 1
    s3 = threshold_stddev(df, "score", 3.0).collect()
    assert s3[0].threshold == pytest.approx(14.723180, abs=1e-6) and sum(r.prediction for r in s3) == 0
    v = threshold_value(df, "score", 4.0).collect()
    assert [r.score for r in v if r.prediction == 1] == [10.0]
    with pytest.raises(ValueError):
        threshold_value(df, "score", None)


def test_metrics_worked_case(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]
    df = spark.createDataFrame([(s, l, int(s > 0.5)) for s, l in rows], "score double, label int, prediction int")
    r = metrics.ranking_metrics(df, "score", "label").collect()[0]
    assert r.roc_auc == pytest.approx(0.722222, abs=1e-6) and r.pr_auc == pytest.approx(0.755556, abs=1e-6)
    cm = metrics.confusion_matrix(df).collect()[0]
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (2, 1, 1, 2)
    d = metrics.detection_metrics(df).collect()[0]
    assert d.precision == pytest.approx(2 / 3) and d.recall == pytest.approx(2 / 3) and d.f1 == pytest.approx(2 / 3)


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "score double, label int")
    r = metrics.ranking_metrics(df, "score", "label").collect()[0]
    assert r.roc_auc is None and r.pr_auc is None


def test_splits_have_exact_sizes_and_are_stable(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("k"), (F.col("id") % 50 == 0).cast("int").alias("c"))
    h = holdout_split(df, "k", 0.2, 42)
    assert h.where(F.col("split") == "test").count() == math.ceil(0.2 * 1003)
    again = holdout_split(df.repartition(7), "k", 0.2, 42)
    assert h.where("split = 'test'").select("k").subtract(again.where("split = 'test'").select("k")).count() == 0
    s = stratified_split(df, "k", "c", 0.3, 42)
    per = {r.c: r.n for r in s.where(F.col("split") == "test").groupBy("c").agg(F.count("*").alias("n")).collect()}
    sizes = {r.c: r.n for r in df.groupBy("c").agg(F.count("*").alias("n")).collect()}
    assert sum(per.values()) == math.ceil(0.3 * 1003)
    assert all(abs(per[c] - 0.3 * sizes[c]) < 1 for c in sizes)


def test_channels_are_named_by_position_or_by_a_list(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert name_channels(df).columns == ["channel_0", "channel_1"]
    assert name_channels(df, ["x", "y"]).first().asDict() == {"x": 1.0, "y": 2.0}
    with pytest.raises(ValueError):
        name_channels(df, ["x"])
