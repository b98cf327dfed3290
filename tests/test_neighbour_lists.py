"""Neighbours stay in one list per row, also while their figures are looked up."""

import numpy as np

from faultline.operators.detectors import lof
from faultline.operators.detectors.knn import nearest_lists


def test_factors_over_several_blocks_with_text_keys(spark, monkeypatch):
    monkeypatch.setattr(lof, "QUERY_ROWS", 7)
    k, points = 4, np.random.default_rng(3).normal(size=(60, 2))  # made up for this test
    rows = [("g", f"r{i:02}", *map(float, p)) for i, p in enumerate(points)]
    df = spark.createDataFrame([*rows, ("alone", "r00", 0.0, 0.0)], "g string, k string, a double, b double")

    lists = nearest_lists(df, df, ["g"], "k", "k", ["a", "b"], k, exclude_self=True).collect()
    assert len(lists) == 60 and all(len(r.neighbors) == len(r.distances) == k for r in lists)

    away = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(away, np.inf)
    near = away.argsort(axis=1)[:, :k]
    distance = np.take_along_axis(away, near, axis=1)
    density = 1 / (np.maximum(distance, distance[near, -1]).mean(axis=1) + lof.EPS)
    factor = density[near].mean(axis=1) / density
    model, _ = lof.fit_lof(df, ["g"], "k", ["a", "b"], k)
    got = {r.k: r.lof for r in model.collect()}
    assert len(got) == 60
    np.testing.assert_allclose([got[f"r{i:02}"] for i in range(60)], factor)
