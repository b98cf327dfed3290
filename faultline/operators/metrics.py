"""Detection quality: confusion counts, class metrics, ranking metrics and top-n views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.columns import safe_div
from faultline.operators.ranking import running_totals


def prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    """Precision, recall and F1, each 0 on a zero denominator."""
    p = safe_div(tp, tp + fp)
    r = safe_div(tp, tp + fn)
    f1 = safe_div(2 * p * r, p + r)
    return p, r, f1


def confusion_matrix(df: DataFrame, label_col: str = "label", pred_col: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp per group."""
    lab, pred = F.col(label_col), F.col(pred_col)
    return df.groupBy(*list(by)).agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"), F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"), F.count_if((lab == 1) & (pred == 1)).alias("tp"))


def detection_metrics(df: DataFrame, label_col: str = "label", pred_col: str = "prediction",
                      by: Sequence[str] = ()) -> DataFrame:
    """Class-1 precision, recall, F1 and accuracy per group."""
    cm = confusion_matrix(df, label_col, pred_col, by)
    p, r, f1 = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return cm.select(*list(by), p.alias("precision"), r.alias("recall"), f1.alias("f1"),
                     safe_div(F.col("tp") + F.col("tn"), n).alias("accuracy"))


def classification_report(df: DataFrame, label_col: str = "label", pred_col: str = "prediction",
                          by: Sequence[str] = ()) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision, recall,
    f1 and support, computed from the four confusion counts of each group."""
    by = list(by)
    cm = confusion_matrix(df, label_col, pred_col, by)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1, f11 = prf(tp, fp, fn)
    p0, r0, f10 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = safe_div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = [row("0", p0, r0, f10, s0), row("1", p1, r1, f11, s1), row("accuracy", acc, acc, acc, n),
            row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f10 + f11) / 2, n),
            row("weighted avg", safe_div(p0 * s0 + p1 * s1, n), safe_div(r0 * s0 + r1 * s1, n),
                safe_div(f10 * s0 + f11 * s1, n), n)]
    return cm.select(*by, F.inline(F.array(*rows)))


def ranking_metrics(df: DataFrame, score_col: str, label_col: str = "label",
                    by: Sequence[str] = ()) -> DataFrame:
    """ROC AUC (ties count one half) and step-wise average precision per group.

    Rows are grouped by distinct score (partial aggregation), and the running
    positive/negative counts come from bucketed running totals, never from one
    unpartitioned window. Null when a group has only one class.
    """
    by = list(by)
    s = F.col(score_col)
    base = df.where(s.isNotNull() & F.col(label_col).isNotNull())
    per_score = base.groupBy(*by, score_col).agg(F.count_if(F.col(label_col) == 1).alias("p"),
                                                 F.count_if(F.col(label_col) != 1).alias("n"))
    cum = running_totals(per_score, by, score_col, ["p", "n"], descending=True)
    agg = cum.groupBy(*by).agg(
        F.sum("p").alias("n_pos"), F.sum("n").alias("n_neg"),
        F.sum(F.col("n") * (F.col("cum_p") - F.col("p") / 2.0)).alias("_roc"),
        F.sum(F.col("p") * F.col("cum_p") / (F.col("cum_p") + F.col("cum_n"))).alias("_ap"))
    valid = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(*by,
                      F.when(valid, F.col("_roc") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
                      F.when(valid, F.col("_ap") / F.col("n_pos")).alias("pr_auc"),
                      F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"))


def anomaly_rate(df: DataFrame, pred_col: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Flagged and unflagged counts and the percent flagged; needs no labels."""
    agg = df.groupBy(*list(by)).agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_if(F.col(pred_col) == 1).alias("n_flagged"))
    return agg.select(*list(by), "n_rows", "n_flagged", (F.col("n_rows") - F.col("n_flagged")).alias("n_unflagged"),
                      safe_div(100.0 * F.col("n_flagged"), F.col("n_rows"), None).alias("pct_flagged"))


def outcome(label_col: str = "label", pred_col: str = "prediction") -> Column:
    lab, pred = F.col(label_col), F.col(pred_col)
    return (F.when((lab == 1) & (pred == 1), "TP").when((lab == 0) & (pred == 1), "FP")
            .when((lab == 0) & (pred == 0), "TN").when((lab == 1) & (pred == 0), "FN"))


def tag_outcomes(df: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    return df.withColumn("outcome", outcome(label_col, pred_col))


def outcome_score_stats(tagged: DataFrame, score_col: str = "score") -> DataFrame:
    return (tagged.where(F.col("outcome").isNotNull()).groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("n"), F.min(score_col).alias("min_score"),
                 F.max(score_col).alias("max_score")))


def top_n(df: DataFrame, score_col: str, key_col: str, n: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """The n highest scores per group, ties to the lower key, with a 1-based rank.

    Without groups this is a take-ordered (each task keeps its own top n); with
    groups Spark applies the rank limit before the shuffle.
    """
    by = list(by)
    order = [F.col(score_col).desc_nulls_last(), F.col(key_col).asc()]
    if not by:
        top = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)  # at most n rows reach this window
        return top.withColumn("rank", F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def precision_at_n(df: DataFrame, score_col: str, key_col: str, label_col: str = "label",
                   n: int = 50, by: Sequence[str] = ()) -> DataFrame:
    top = top_n(df, score_col, key_col, n, by)
    agg = top.groupBy(*list(by)).agg(F.count(F.lit(1)).cast("int").alias("n"),
                                     F.count_if(F.col(label_col) == 1).alias("n_true"))
    return agg.select(*list(by), "n", "n_true", safe_div(F.col("n_true"), F.col("n"), None).alias("precision_at_n"))
