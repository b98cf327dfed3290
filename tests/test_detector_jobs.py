"""Detector jobs on a small table: fitted models, saved models and user detectors."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import ranking
from faultline.plans import autoencoder, forest, neighbours, telemetry
from faultline.sources.telemetry import CHANNELS


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def readings(spark, small):
    """Clean readings as (machine, split) -> (seq, channels), without rows that lack a channel."""
    found = {}
    for r in telemetry.clean(spark, small).orderBy("machine_id", "split", "seq").collect():
        row = [r[c] for c in CHANNELS]
        if None not in row:
            found.setdefault((r.machine_id, r.split), []).append((r.seq, row))
    return {k: ([s for s, _ in v], np.array([x for _, x in v])) for k, v in found.items()}


def test_each_forest_has_its_trees_and_samples(spark, small, readings):
    nodes = forest.iforest_fit(spark, small).toPandas()
    assert set(nodes.machine_id) == {m for m, split in readings if split == "train"}
    for machine, own in nodes.groupby("machine_id"):
        sample = min(256, len(readings[machine, "train"][0]))
        assert own.tree.nunique() == 100
        leaves = own[own.feature.isna()]
        assert (leaves.groupby("tree")["size"].sum() == sample).all()
        assert own.depth.max() <= np.ceil(np.log2(sample))


def test_autoencoders_learn(spark, small, readings):
    history = autoencoder.autoencoder_fit(spark, small).toPandas()
    for machine, own in history.groupby("machine_id"):
        own = own.sort_values("epoch")
        assert len(own) == 15 and own.loss.iloc[-1] < own.loss.iloc[0]
        assert own.n_train.iloc[0] + own.n_val.iloc[0] == len(readings[machine, "train"][0])


def test_sampled_outlier_factors_cover_every_test_reading(spark, small, readings):
    sizes = {m: len(seq) for (m, split), (seq, _) in readings.items() if split == "train"}
    sampled = neighbours.approx_lof_sampled(spark, small, k=5)
    found = {(r.machine_id, r.seq): r for r in sampled.collect()}
    assert len(found) == sum(len(seq) for (_, split), (seq, _) in readings.items() if split == "test")
    assert all(r.sample_size == min(2048, sizes[r.machine_id]) for r in found.values())


def test_only_keys_are_ranked_to_draw_a_sample(spark, small, monkeypatch):
    ranked, rank = [], ranking.dense_position

    def watched(df, *args, **kwargs):
        ranked.append(df.columns)
        return rank(df, *args, **kwargs)

    monkeypatch.setattr(ranking, "dense_position", watched)
    neighbours.approx_lof_sampled(spark, small, k=5)
    assert ranked == [["machine_id", "seq", "_h"]]


def test_seed_stability_describes_every_metric(spark, small):
    found = {r.metric: r for r in forest.seed_stability(spark, small, seeds=(0, 1, 2)).collect()}
    assert set(found) == {"precision", "recall", "f1", "roc_auc", "pr_auc"}
    for r in found.values():
        assert r.n_seeds == 3 and r["min"] <= r["mean"] <= r["max"]
        if r["mean"]:
            share = r["std"] / r["mean"]
            assert r.grade == ("good" if share < 0.03 else "acceptable" if share < 0.1 else "review")
