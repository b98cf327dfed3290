"""Plan checks: no row-at-a-time Python UDF, and no window over an unpartitioned input,
in the jobs that touch every row. Windows run per group or per bucket; the only
windows without partition keys run over the small per-bucket count tables of the
two-level ranks (ordered by ``_bkt``) or the per-class quota table of stratified
splits (ordered by ``_rem``), whose sizes do not follow the row count."""

from __future__ import annotations

import re

import pytest

from faultline.plans import cards, neighbours, telemetry

JOBS = {
    "flagged_rows": telemetry.flagged_rows,
    "anomaly_segments": telemetry.anomaly_segments,
    "root_causes_by_segment": telemetry.root_causes_by_segment,
    "population_stability": telemetry.population_stability,
    "roc_auc": cards.roc_auc,
    "holdout_split": cards.holdout_split_job,
    "load_card_payments": cards.load_card_payments,
    "knn_join": neighbours.knn_join_job,
}


def unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes without partition keys. A node prints as ``Window [expressions],
    [partition keys], [order keys]``, and the partition list is left out when empty."""
    nodes = [line for line in plan.splitlines() if "Window [" in line]
    return [n for n in nodes if not re.search(r"\], \[[^\[\]]*\], \[[^\[\]]*\]\s*$", n)]


def test_the_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_partitioned_and_vectorised(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    data_sized = [w for w in unpartitioned_windows(plan)
                  if not re.search(r"windowspecdefinition\((_bkt|_rem)#", w)
                  and "windowspecdefinition(specifiedwindowframe" not in w]
    assert not data_sized, f"unpartitioned window in {name}: {data_sized}"
