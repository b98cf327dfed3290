"""The neighbour join skips cells that are out of reach and still equals brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators.detectors import knn

SCHEMA = "g string, k long, a double, b double, c double"


def clustered(n: int, seed: int, spread: float) -> list[tuple]:
    """Rows around 12 distant centres, one of which holds a third of them; ``h`` is a small group."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).uniform(-100, 100, (12, 3))
    place = np.where(rng.random(n) < 0.33, 0, rng.integers(0, 12, n))
    values = (10 * (centres[place] + rng.normal(0, spread, (n, 3)))).round()  # whole numbers, so equal distances are exactly equal
    return [("h" if i % 50 == 0 else "g", i, *map(float, x)) for i, x in enumerate(values)]


def brute_force(queries, references, k, exclude_self=False):
    rows = set()
    for g, key, *x in queries:
        near = sorted((float(np.sqrt(((np.array(x) - y) ** 2).sum())), other) for h, other, *y in references
                      if h == g and not (exclude_self and other == key))
        rows |= {(g, key, rank, other, round(d, 9)) for rank, (d, other) in enumerate(near[:k], 1)}
    return rows


@pytest.mark.parametrize(("spread", "exclude_self"), [(1.0, False), (1.0, True), (80.0, False)])
def test_equals_brute_force(spark, spread, exclude_self):
    references = clustered(400, 1, spread)
    queries = references if exclude_self else clustered(120, 2, spread)
    got = knn.knn_join(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(references, SCHEMA), ["g"], "k", "k",
                       ["a", "b", "c"], 6, exclude_self, block_rows=20)
    assert {(*row[:4], round(row[4], 9)) for row in got.collect()} == brute_force(queries, references, 6, exclude_self)


def test_clusters_need_few_pairs_of_blocks(spark):
    q = spark.createDataFrame(clustered(400, 2, 1.0), SCHEMA)
    r = spark.createDataFrame(clustered(2000, 1, 1.0), SCHEMA).withColumnRenamed("k", "_rk")
    sizes = spark.createDataFrame([("g", 20, 100), ("h", 1, 2)], "g string, _qbn int, _rbn int")
    queries, references = knn.near_blocks(q, r, sizes, ["g"], "k", ["a", "b", "c"], 5, 20)
    compared = (queries.groupBy("g", *knn.PAIR).agg(F.count("*").alias("x"))
                .join(references.groupBy("g", *knn.PAIR).agg(F.count("*").alias("y")), ["g", *knn.PAIR])
                .agg(F.sum(F.col("x") * F.col("y")), F.max("y")).first())
    assert compared[0] < 0.4 * 400 * 2000
    assert compared[1] < 50


def test_equal_and_distant_rows_in_several_batches():
    rng = np.random.default_rng(4)
    references = np.concatenate([np.full((3000, 2), 1e6), 1e6 + rng.integers(0, 40, (3000, 2)), [[1e25, 0.0]]])
    queries = references[[0, 10, 3500, 4000, 6000]]
    nearest = knn._Nearest(queries, np.array([0, 10, 3500, 4000, 6000]), 5, True)
    for start in range(0, len(references), 2500):
        nearest.show(references[start:start + 2500], np.arange(len(references))[start:start + 2500])
    for i, key in enumerate(nearest.keys):
        away = np.sqrt(((references - queries[i]) ** 2).sum(axis=1))
        away[key] = np.inf
        order = np.argsort(away, kind="stable")[:5]
        assert nearest.neighbor[i].tolist() == order.tolist() and nearest.distance[i].tolist() == away[order].tolist()
