"""Turning scores into 0/1 flags. Comparisons are strict (score > threshold) and the
statistics come from the batch being scored, per group when ``by`` is given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators._util import join_on
from faultline.operators.quantiles import exact_percentiles, percentile_by


def orient_scores(df: DataFrame, score_col: str, higher_is_anomalous: bool,
                  out_col: str = "anomaly_score") -> DataFrame:
    """Scores where higher always means more anomalous; no rescaling, null stays null."""
    s = F.col(score_col)
    return df.withColumn(out_col, s if higher_is_anomalous else -s)


def flag(score_col: str, threshold_col: str = "threshold"):
    """1 if score > threshold, else 0 (a null score or threshold is not flagged)."""
    return F.coalesce(F.col(score_col) > F.col(threshold_col), F.lit(False)).cast("int")


def threshold_percentile(df: DataFrame, score_col: str, percentile: float = 95.0,
                         by: Sequence[str] = ()) -> DataFrame:
    """Add threshold (linearly interpolated percentile of the batch) and prediction."""
    t = percentile_by(df, by, score_col, percentile / 100.0)
    return join_on(df, t, by, how="left").withColumn("prediction", flag(score_col))


def stddev_threshold_table(df: DataFrame, score_col: str, factor: float = 3.0,
                           by: Sequence[str] = ()) -> DataFrame:
    return (df.groupBy(*list(by)).agg((F.avg(score_col) + F.lit(float(factor)) * F.stddev_pop(score_col))
                                      .alias("threshold")))


def threshold_stddev(df: DataFrame, score_col: str, factor: float = 3.0,
                     by: Sequence[str] = ()) -> DataFrame:
    """Add threshold = mean + factor * population std of the batch, and prediction."""
    t = stddev_threshold_table(df, score_col, factor, by)
    return join_on(df, t, by, how="left").withColumn("prediction", flag(score_col))


def threshold_value(df: DataFrame, score_col: str, value: float | None) -> DataFrame:
    """Fixed cut-off; a missing value is an error."""
    if value is None:
        raise ValueError("threshold_value needs a value")
    return df.withColumn("threshold", F.lit(float(value))).withColumn("prediction", flag(score_col))


def threshold_sweep(df: DataFrame, score_col: str, label_col: str, percentiles: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Per percentile: threshold, n_flagged and class-1 precision, recall and F1.

    The percentile table has len(percentiles) rows per group; each scored row meets
    every cut-off inside one aggregation (no per-cut-off pass over the data).
    """
    by = list(by)
    t = (exact_percentiles(df, by, score_col, [p / 100.0 for p in percentiles])
         .select(*by, (F.round(F.col("q") * 100, 6)).alias("percentile"), F.col("value").alias("threshold")))
    j = join_on(df.select(*by, score_col, label_col), t, by)
    pred = F.col(score_col) > F.col("threshold")
    lab = F.col(label_col) == 1
    agg = (j.groupBy(*by, "percentile", "threshold")
           .agg(F.count_if(pred).alias("n_flagged"), F.count_if(pred & lab).alias("_tp"),
                F.count_if(pred & ~lab).alias("_fp"), F.count_if(~pred & lab).alias("_fn")))
    from faultline.operators.metrics import prf
    p, r, f1 = prf(F.col("_tp"), F.col("_fp"), F.col("_fn"))
    return agg.select(*by, F.col("percentile").cast("int").alias("percentile"), "threshold", "n_flagged",
                      p.alias("precision"), r.alias("recall"), f1.alias("f1"))
