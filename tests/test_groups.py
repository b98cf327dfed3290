"""Groups that lack a split or labels, ties, and groups of unequal size, on small rows made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import rca
from faultline.operators.detectors.knn import knn_join
from faultline.operators.prepare import scaler_fit, scaler_transform
from faultline.operators.quantiles import exact_percentiles
from faultline.plans import telemetry


def series(groups: dict[str, int], seed: int = 0) -> list[tuple]:
    rows = []
    for g, n in groups.items():
        x = np.random.default_rng([seed, ord(g)]).normal(size=(n, 3))
        rows += [(g, i, *map(float, v)) for i, v in enumerate(x)]
    return rows


SERIES = "g string, seq long, f0 double, f1 double, f2 double"


def test_statistics_cover_machines_without_training_rows(spark):
    channels = ", ".join(f"{c} double" for c in telemetry.CHANNELS)
    rows = [("a", "train", *[float(i)] * 38) for i in range(4)] + [("b", "test", *[1.0] * 38)]
    readings = spark.createDataFrame(rows, f"machine_id string, split string, {channels}")
    stats = scaler_fit(telemetry.train_values(readings), telemetry.CHANNELS, ["machine_id"])
    found = {r.machine_id: (r.channel_0__n, r.channel_0__mean, r.channel_0__scale) for r in stats.collect()}
    assert found["a"][:2] == (4, 1.5) and found["b"] == (0, None, 1.0)
    only_a = stats.where("machine_id = 'a'")
    assert scaler_transform(readings, only_a, telemetry.CHANNELS, ["machine_id"]).count() == len(rows)


def test_a_very_long_incident_matches_the_first_segment(spark):
    notes = spark.createDataFrame([(1, "m", 3, 2 ** 62, ["c"]), (2, "n", 0, 2 ** 62, ["c"])],
                                  "note_id long, machine_id string, start_seq long, end_seq long, channels array<string>")
    causes = spark.createDataFrame([("m", 0, 0, 2, 1, "c"), ("m", 1, 9_000, 9_001, 1, "c"), ("m", 2, 20_000, 20_001, 1, "d")],
                                   "machine_id string, segment_id int, start_seq long, end_seq long, rank int, feature string")
    found = {r.note_id: (r.matched_segment_id, r.hit_at_k) for r in rca.match_incidents(notes, causes).collect()}
    assert found == {1: (1, True), 2: (None, False)}


def test_percentiles_with_many_ties(spark):
    values = [0.5] * 7_000 + list(np.random.default_rng(2).normal(size=3_000))
    df = spark.createDataFrame([(float(v),) for v in values], "v double").withColumn("g", F.lit("a"))
    qs = [0.0, 0.25, 0.5, 0.77, 0.95, 1.0]
    found = {r.q: r.value for r in exact_percentiles(df, ["g"], "v", qs).collect()}
    assert [found[q] for q in qs] == pytest.approx(list(np.quantile(values, qs)), abs=1e-12)


def test_neighbours_of_a_tight_cluster_far_from_the_origin(spark):
    x = 1e6 + np.random.default_rng(3).normal(size=(400, 3)) * 1e-3
    df = spark.createDataFrame([("a", i, *map(float, v)) for i, v in enumerate(x)], SERIES)
    found = knn_join(df.where("seq < 20"), df, ["g"], "seq", "seq", ["f0", "f1", "f2"], 5).collect()
    distance = np.sqrt(((x[:20, None] - x[None]) ** 2).sum(axis=2))
    nearest = np.lexsort((np.tile(np.arange(400), (20, 1)), distance), axis=-1)[:, :5]
    assert {(r.seq, r["rank"], r.neighbor) for r in found} == {
        (q, k + 1, int(n)) for q in range(20) for k, n in enumerate(nearest[q])}
