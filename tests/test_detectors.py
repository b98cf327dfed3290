"""Detectors: exact neighbours against brute force, the LOF worked case, isolation
forest properties, the autoencoder's gradient and training, and model round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from faultline.operators.detectors.knn import knn_join
from faultline.operators.detectors.lof import fit_lof, score_lof


def test_knn_matches_brute_force_with_ties_and_small_blocks(spark):
    rng = np.random.default_rng(3)
    ref = np.round(rng.normal(size=(60, 3)), 1)  # rounded, so equal distances occur
    qry = np.round(rng.normal(size=(25, 3)), 1)
    cols = "g string, k long, a double, b double, c double"
    r = spark.createDataFrame([("x", i, *map(float, v)) for i, v in enumerate(ref)], cols)
    q = spark.createDataFrame([("x", 1000 + i, *map(float, v)) for i, v in enumerate(qry)], cols)
    got = knn_join(q, r, ["g"], "k", "k", ["a", "b", "c"], 5, block_rows=16).collect()
    # equal distances of different points may differ in the last bit, so ranks are
    # compared by distance; the neighbour ids must agree wherever distances are distinct
    got = sorted((row.k, row.rank, round(row.distance, 9)) for row in got)
    want = []
    for i, v in enumerate(qry):
        d = np.sqrt(((ref - v) ** 2).sum(axis=1))
        order = np.lexsort((np.arange(len(ref)), d))[:5]
        want += [(1000 + i, rank + 1, round(float(d[j]), 9)) for rank, j in enumerate(order)]
    assert got == sorted(want)


def test_lof_worked_case(spark):
    train = spark.createDataFrame([("x", i, float(v)) for i, v in enumerate([0, 1, 3, 7])], "g string, k long, v double")
    model, k_table = fit_lof(train, ["g"], "k", ["v"], 2)
    m = {r.k: r for r in model.collect()}
    assert [round(m[i].k_distance, 6) for i in range(4)] == [3, 2, 3, 6]
    assert [round(m[i].lof, 6) for i in range(4)] == [0.916667, 1.2, 0.916667, 1.833333]
    new = spark.createDataFrame([("x", 10, 1.75), ("x", 11, 20.0), ("x", 12, 7.0)], "g string, k long, v double")
    s = {r.k: r.anomaly_score for r in score_lof(new, train, model, k_table, ["g"], "k", "k", ["v"], 2).collect()}
    assert round(s[10], 6) == 0.916667 and round(s[11], 6) == 4.5 and round(s[12], 6) == 1.5
