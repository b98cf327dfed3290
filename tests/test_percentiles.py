"""Exact percentiles, also where the sketch behind them is off."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.operators import quantiles

QS = [0.0, 0.05, 0.5, 0.95, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(4)
    groups = {"spread": rng.normal(size=20_000), "ties": rng.integers(0, 5, 20_000).astype(float),
              "few": np.array([3.0, 1.0]), "one": np.array([7.0]), "endless": np.array([-np.inf, 0.0, 1.0, np.inf, np.inf])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("few", None), ("few", float("nan")), ("none", None)]
    return groups, spark.createDataFrame(rows, "g string, v double").repartition(4)


@pytest.mark.parametrize("shift", [0.0, 0.003, -0.003, 0.05, 0.5])
def test_percentiles_are_exact_whatever_the_sketch_says(values, monkeypatch, shift):
    groups, df = values
    sketch = F.percentile_approx
    monkeypatch.setattr(quantiles.F, "percentile_approx",
                        lambda col, ps, acc: sketch(col, [min(1.0, max(0.0, p + shift)) for p in ps], acc))
    found = {(r.g, r.q): r.value for r in quantiles.exact_percentiles(df, ["g"], "v", QS).collect()}
    assert {g for g, _ in found} == set(groups)
    for g in ("spread", "ties", "few", "one"):
        assert [found[g, q] for q in QS] == pytest.approx(list(np.quantile(groups[g], QS)), abs=1e-12)
    assert (found["endless", 0.0], found["endless", 0.5], found["endless", 1.0]) == (-np.inf, 1.0, np.inf)


def test_a_missed_bound_does_not_open_the_whole_group(values, monkeypatch):
    groups, df = values
    sketch = F.percentile_approx
    monkeypatch.setattr(quantiles.F, "percentile_approx",
                        lambda col, ps, acc: sketch(col, [min(1.0, p + 0.003) for p in ps], acc))
    vals = df.where("g = 'spread'").select("g", F.col("v").alias("_v"))
    for r in quantiles._bounds(vals, ["g"], [0.5, 0.95], 1e-4).collect():
        inside = np.sum((groups["spread"] >= r["_a"]) & (groups["spread"] <= r["_b"]))
        assert r["_off"] == np.sum(groups["spread"] < r["_a"]) and r["_off"] <= r["_lo"] and inside < 0.02 * r["_n"]


def test_values_are_counted_by_hashing_not_by_sorting(spark):
    vals = spark.createDataFrame([("x", float(v)) for v in range(101)], "g string, v double")
    found = quantiles.exact_percentiles(vals, ["g"], "v", [i / 10 for i in range(11)])
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.value for r in found.collect()) == [10.0 * i for i in range(11)]
