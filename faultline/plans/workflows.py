"""Detection workflows: the whole pipeline over a grid of detectors and thresholds.

    load -> standardise -> fit -> score -> threshold -> evaluate -> rank causes
         -> match incidents -> leaderboard -> keep the best model -> reuse it

Everything runs per group (a machine, a rig run, a whole table), so one Spark job
covers every series. Each detector is fitted and scored once; all of its threshold
rules are applied to the stored scores in one pass, with the rule as one more
grouping key. A detector that fails is recorded on the leaderboard and the others go
on: its scores are materialised inside the ``try``, so the failure surfaces there.

Datasets are described by :class:`Dataset`; the named workflows for telemetry, rig
sensor logs and card payments live in :mod:`faultline.plans.grids`.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators import metrics, rca
from faultline.operators.detectors.estimators import Detector, FittedDetector
from faultline.operators.prepare import rows_with_nulls, rows_without_nulls, scaler_fit, scaler_transform
from faultline.operators.quantiles import percentile_by
from faultline.operators.thresholds import stddev_threshold_table
from faultline.session import materialize
from faultline.sources.versioned import publish_folder

THRESHOLD_RULES = ("default", "percentile_95", "percentile_97", "stddev_3")
BOARD_METRICS = ["precision", "recall", "f1", "roc_auc", "pr_auc", "rca_hit_at_k"]
#: A detector can't tell normal from abnormal by a single reading.
MIN_FIT_ROWS = 2


@dataclass
class Dataset:
    """A benchmark: rows to score, optional training rows and the roles of columns.

    ``features`` feed the detectors after standard scaling; root causes use the raw
    values. ``order_col`` (a dense position per group) enables anomaly segments and
    incident matching; ``incidents`` are ``(note_id, by..., start_seq, end_seq,
    channels)``.
    """

    name: str
    test: DataFrame
    train: DataFrame | None
    by: list[str]
    key: str
    features: list[str]
    label_col: str | None = "label"
    order_col: str | None = None
    incidents: DataFrame | None = None
    kind: str = "tabular"
    extra: dict = field(default_factory=dict)


@dataclass
class GridResult:
    leaderboard: DataFrame
    predictions: DataFrame
    segment_causes: DataFrame | None
    matches: DataFrame | None
    root_causes: DataFrame
    models: dict[str, FittedDetector]
    scaler: DataFrame
    profile: DataFrame | None


def run_id_of(detector: str, rule: str) -> str:
    """``detector`` alone for its default threshold, else ``detector__rule``."""
    return detector if rule == "default" else f"{detector}__{rule}"


# ---------------------------------------------------------------- preparation

def prepare(ds: Dataset, use_test_only: bool = False) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(scaler, scaled train, scaled test, quarantine). Rows with a null or NaN feature
    are quarantined; statistics come from the training rows that are kept, or from the test
    rows themselves in data-only mode. Groups with fewer than ``MIN_FIT_ROWS`` rows to fit have
    no scaled training rows."""
    by, feats = ds.by, ds.features
    base = rows_without_nulls(ds.train if (ds.train is not None and not use_test_only) else ds.test, feats)
    scaler = materialize(scaler_fit(base, feats, by))
    cols = [*by, ds.key, *feats]
    test_ok = rows_without_nulls(ds.test, feats)
    quarantine = rows_with_nulls(ds.test, feats).select(*by, ds.key)
    scaled_test = materialize(scaler_transform(test_ok.select(*cols), scaler, feats, by))
    if ds.train is not None and not use_test_only:
        scaled_train = materialize(scaler_transform(rows_without_nulls(ds.train, feats).select(*cols), scaler,
                                                    feats, by))
    else:
        scaled_train = scaled_test
    enough = scaled_train.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= MIN_FIT_ROWS)
    scaled_train = scaled_train.join(enough.select(*by), on=by, how="left_semi")
    return scaler, scaled_train, scaled_test, quarantine


def rule_thresholds(model: FittedDetector, scored: DataFrame, by: Sequence[str],
                    rules: Sequence[str]) -> DataFrame:
    """``(by..., rule, threshold)`` for every rule; one row per group and rule."""
    parts = []
    for rule in rules:
        if rule == "default":
            t = model.default_threshold(scored)
        elif rule.startswith("percentile_"):
            t = percentile_by(scored, by, "anomaly_score", float(rule.split("_", 1)[1]) / 100.0, "threshold")
        elif rule.startswith("stddev_"):
            t = stddev_threshold_table(scored, "anomaly_score", float(rule.split("_", 1)[1]), by)
        else:
            raise ValueError(f"unknown threshold rule {rule!r}")
        parts.append(t.select(*by, F.lit(rule).alias("rule"), F.col("threshold").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- the grid

def benchmark_grid(ds: Dataset, detectors: Sequence[Detector], rules: Sequence[str] = ("default",),
                   use_test_only: bool = False, top_k: int = 5, rca_enabled: bool = True) -> GridResult:
    """Every detector x threshold rule, per group, with metrics and root causes."""
    by, key = ds.by, ds.key
    rules = list(rules)
    names = [d.name for d in detectors]
    if len(set(names)) != len(names):
        raise ValueError(f"detector names must be unique in a grid: {names}")
    scaler, train_s, test_s, _ = prepare(ds, use_test_only)
    # all groups of the input, also those without a complete row: their runs are on the board as failed
    groups = ds.test.select(*by)
    if ds.train is not None:
        groups = groups.unionByName(ds.train.select(*by))
    groups = materialize(groups.distinct())
    scored_parts, failures, models = [], [], {}
    for pos, det in enumerate(detectors):
        try:
            model = det.fit(train_s, by, key, ds.features)
            scored = materialize(model.score(test_s))
            th = materialize(rule_thresholds(model, scored, by, rules))
            models[det.name] = model
            scored_parts.append(
                scored.join(th, on=by)
                .select(*by, F.lit(pos).alias("_det_pos"), F.lit(det.name).alias("detector_name"), "rule", key,
                        "anomaly_score", "threshold",
                        F.coalesce(F.col("anomaly_score") > F.col("threshold"), F.lit(False)).cast("int")
                        .alias("prediction")))
        except Exception as exc:  # one failing detector is recorded; the grid goes on
            failures.append((pos, det.name, f"{type(exc).__name__}: {exc}"))
    spark = test_s.sparkSession
    rule_pos = spark.createDataFrame([(i, r) for i, r in enumerate(rules)], "_rule_pos int, rule string")
    if scored_parts:
        preds = scored_parts[0]
        for p in scored_parts[1:]:
            preds = preds.unionByName(p)
        preds = preds.join(F.broadcast(rule_pos), on="rule")
        run_id = (F.when(F.col("rule") == "default", F.col("detector_name"))
                  .otherwise(F.concat(F.col("detector_name"), F.lit("__"), F.col("rule"))))
        preds = preds.withColumn("run_id", run_id)
        if ds.label_col:
            preds = preds.join(ds.test.select(*by, key, F.col(ds.label_col).cast("int").alias("label")),
                               on=[*by, key], how="left")
        else:
            preds = preds.withColumn("label", F.lit(None).cast("int"))
        preds = materialize(preds)
    else:
        preds = None
    errors = {name: error for _, name, error in failures}
    planned = [(pos * len(rules) + i, run_id_of(name, r), name, r, errors.get(name, f"needs {MIN_FIT_ROWS} complete rows to fit and one to score"))
               for pos, name in enumerate(names) for i, r in enumerate(rules)]
    return _evaluate(ds, preds, planned, rules, groups, scaler, models, use_test_only, top_k, rca_enabled)


def _evaluate(ds: Dataset, preds: DataFrame | None, planned: list, rules: list[str], groups: DataFrame,
              scaler: DataFrame, models: dict, use_test_only: bool, top_k: int, rca_enabled: bool) -> GridResult:
    by, key = ds.by, ds.key
    spark = groups.sparkSession
    run_keys = [*by, "run_id"]
    board_cols = [*by, "position", "run_id", "status", "detector_name", "threshold_strategy",
                  *BOARD_METRICS, "top_k", "error"]
    board_schema = T.StructType([*[f for f in groups.schema.fields],
                                 T.StructField("position", T.IntegerType()), T.StructField("run_id", T.StringType()),
                                 T.StructField("status", T.StringType()), T.StructField("detector_name", T.StringType()),
                                 T.StructField("threshold_strategy", T.StringType()),
                                 *[T.StructField(m, T.DoubleType()) for m in BOARD_METRICS],
                                 T.StructField("top_k", T.IntegerType()), T.StructField("error", T.StringType())])
    board = spark.createDataFrame([], board_schema)
    seg_causes = matches = None
    root = spark.createDataFrame([], T.StructType([*groups.schema.fields, T.StructField("run_id", T.StringType()),
                                                   T.StructField("rank", T.IntegerType()),
                                                   T.StructField("feature", T.StringType()),
                                                   T.StructField("contribution_score", T.DoubleType())]))
    profile = None
    if preds is not None:
        labelled = preds.where(F.col("label").isNotNull())
        det = metrics.detection_metrics(labelled, by=[*run_keys, "detector_name", "rule", "_det_pos", "_rule_pos"])
        rank = metrics.ranking_metrics(labelled, "anomaly_score", "label", run_keys)
        runs = preds.select(*run_keys, "detector_name", "rule", "_det_pos", "_rule_pos").distinct()
        ev = runs.join(det.drop("accuracy"), on=[*run_keys, "detector_name", "rule", "_det_pos", "_rule_pos"],
                       how="left").join(rank.select(*run_keys, "roc_auc", "pr_auc"), on=run_keys, how="left")
        if not ds.label_col:
            ev = ev.withColumn("precision", F.lit(None).cast("double")).withColumn(
                "recall", F.lit(None).cast("double")).withColumn("f1", F.lit(None).cast("double"))
        hit = None
        if rca_enabled:
            raw = ds.test.select(*by, key, *ds.features)
            if ds.train is not None and not use_test_only:
                profile = materialize(rca.reference_profile(ds.train, ds.features, by))
                prof_by = by
            else:
                # no training data: the baseline is each run's predicted-normal rows, or all rows
                base = rca.baseline_rows(preds.join(raw, on=[*by, key]), run_keys)
                profile = materialize(rca.reference_profile(base, ds.features, run_keys))
                prof_by = run_keys
            flagged = preds.where(F.col("prediction") == 1).join(raw, on=[*by, key])
            contrib = rca.contributions_wide(flagged.select(*run_keys, key, *([ds.order_col] if ds.order_col and
                                                                               ds.order_col != key else []),
                                                            *ds.features), profile, ds.features, prof_by)
            contrib = materialize(contrib)
            root = rca.root_causes_global(contrib, preds.select(*run_keys), ds.features, run_keys, top_k)
            if ds.order_col:
                order = ds.order_col
                segs, members = rca.anomaly_segments(contrib.select(*run_keys, order), run_keys, order)
                seg_contrib = contrib.join(members, on=[*run_keys, order])
                seg_causes = materialize(rca.root_causes_by_segment(seg_contrib, segs, ds.features, run_keys, top_k))
                if ds.incidents is not None:
                    inc = ds.incidents.join(runs.select(*run_keys), on=by)
                    matches = materialize(rca.match_incidents(inc, seg_causes, run_keys))
                    hit = rca.rca_hit_rate(matches, run_keys).select(*run_keys, F.col("hit_rate").alias("rca_hit_at_k"))
                    # a run that flags nothing explains nothing: its rate is unknown, not 0
                    hit = hit.join(contrib.select(*run_keys).distinct(), on=run_keys, how="left_semi")
        ev = ev.join(hit, on=run_keys, how="left") if hit is not None else \
            ev.withColumn("rca_hit_at_k", F.lit(None).cast("double"))
        n_rules = len(rules)
        board = ev.select(*by, (F.col("_det_pos") * n_rules + F.col("_rule_pos")).cast("int").alias("position"),
                          "run_id", F.lit("success").alias("status"), "detector_name",
                          F.col("rule").alias("threshold_strategy"), *BOARD_METRICS,
                          F.lit(int(top_k)).alias("top_k"), F.lit(None).cast("string").alias("error"))
    # every planned run without a result is a failed one, also where only some groups lack it
    board = materialize(board.select(*board_cols))
    plan = spark.createDataFrame(planned, "position int, run_id string, detector_name string, "
                                          "threshold_strategy string, error string")
    failed = (groups.crossJoin(F.broadcast(plan)).join(board.select(*by, "position"), on=[*by, "position"], how="left_anti")
              .select(*by, "position", "run_id", F.lit("failed").alias("status"), "detector_name", "threshold_strategy",
                      *[F.lit(None).cast("double").alias(m) for m in BOARD_METRICS], F.lit(int(top_k)).alias("top_k"),
                      "error"))
    board = materialize(board.unionByName(failed))
    if preds is None:
        preds = spark.createDataFrame([], T.StructType([*groups.schema.fields,
                                                        T.StructField("run_id", T.StringType())]))
    return GridResult(board, preds, seg_causes, matches, root, models, scaler, profile)


# ---------------------------------------------------------------- selection

def best_runs(board: DataFrame, by: Sequence[str], metric: str = "f1", higher_is_better: bool = True) -> DataFrame:
    """Per group, the best successful run by ``metric`` (nulls skipped, lowest position on
    ties), falling back to the first success; ``fallback`` tells which."""
    by = list(by)
    ok = board.where(F.col("status") == "success")
    m = F.col(metric)
    key = F.struct(m.isNotNull().alias("_has"), (m if higher_is_better else -m).alias("_m"),
                   (-F.col("position")).alias("_p"))
    best = ok.groupBy(*by).agg(F.max_by(F.struct("run_id", "position", "detector_name", "threshold_strategy",
                                                 metric), key).alias("_b"))
    return best.select(*by, "_b.run_id", "_b.position", "_b.detector_name", "_b.threshold_strategy",
                       F.col(f"_b.{metric}").alias(metric), F.col(f"_b.{metric}").isNull().alias("fallback"))


def first_success(board: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, the successful run with the lowest position: the recommendation of an
    inference workflow."""
    ok = board.where(F.col("status") == "success")
    return (ok.groupBy(*list(by)).agg(F.min_by(F.struct("run_id", "position", "detector_name", "threshold_strategy"),
                                               F.col("position")).alias("_b"))
            .select(*list(by), "_b.run_id", "_b.position", "_b.detector_name", "_b.threshold_strategy"))


def summarise(board: DataFrame, by: Sequence[str], mode: str, chosen: DataFrame) -> DataFrame:
    """Per group: mode, run counts, and the chosen run with its F1, null where no run succeeded."""
    by = list(by)
    runs = board.join(chosen.select(*by, F.col("run_id").alias("_chosen")), on=by, how="left")
    return runs.groupBy(*by).agg(
        F.lit(mode).alias("mode"), F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "failed").alias("n_failed"), F.max("_chosen").alias("chosen_run_id"),
        F.max(F.when(F.col("run_id") == F.col("_chosen"), F.col("f1"))).alias("chosen_f1"))


# ---------------------------------------------------------------- storage

def write_grid(result: GridResult, ds: Dataset, root: str, workflow: str, mode: str,
               chosen: DataFrame | None = None) -> str:
    """Write the leaderboard, every run's outputs (partitioned by run), the models, the
    scaler and profile, and promote each group's chosen model to ``best_model``. With
    ``chosen`` runs a workflow summary is written too.

    All of it goes to a fresh folder, which is returned. It replaces the workflow's earlier outputs
    once everything is written, so a stop midway leaves those complete."""
    return publish_folder(result.leaderboard.sparkSession, f"{root.rstrip('/')}/{workflow}",
                          lambda folder: _write_outputs(result, ds, folder, workflow, mode, chosen))


def _write_outputs(result: GridResult, ds: Dataset, base: str, workflow: str, mode: str,
                   chosen: DataFrame | None) -> None:
    result.leaderboard.write.mode("overwrite").parquet(f"{base}/leaderboard")
    runs = f"{base}/runs"
    result.predictions.write.mode("overwrite").partitionBy("run_id").parquet(f"{runs}/predictions")
    result.root_causes.write.mode("overwrite").partitionBy("run_id").parquet(f"{runs}/root_causes")
    if result.segment_causes is not None:
        result.segment_causes.write.mode("overwrite").partitionBy("run_id").parquet(f"{runs}/segment_root_causes")
    if result.matches is not None:
        result.matches.write.mode("overwrite").partitionBy("run_id").parquet(f"{runs}/event_matches")
    summary = result.leaderboard.select(
        *ds.by, "run_id", F.lit(workflow).alias("workflow"), F.lit(mode).alias("mode"),
        F.lit(ds.name).alias("dataset_name"), F.struct("detector_name", "threshold_strategy").alias("config"),
        F.struct(*BOARD_METRICS).alias("metrics"), "status", "error",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("generated_at"))
    summary.write.mode("overwrite").partitionBy("run_id").json(f"{runs}/run_summary")
    if chosen is not None:
        summarise(result.leaderboard, ds.by, mode, chosen).write.mode("overwrite").json(f"{base}/workflow_summary")
    if mode == "train":
        for name, model in result.models.items():
            model.save(f"{base}/models/{name}")
        result.scaler.write.mode("overwrite").parquet(f"{base}/models/scaler")
        if result.profile is not None:
            result.profile.write.mode("overwrite").parquet(f"{base}/models/profile")
    if chosen is not None and mode == "train":
        promote_best(result, ds, chosen, f"{base}/best_model")


def promote_best(result: GridResult, ds: Dataset, chosen: DataFrame, path: str) -> None:
    """``best_model``: the selection per group and, per detector, its model state limited
    to the groups where it won; the scaler and profile go along."""
    spark = chosen.sparkSession
    chosen.write.mode("overwrite").parquet(f"{path}/selection")
    sel = spark.read.parquet(f"{path}/selection")
    for name, model in result.models.items():
        groups = sel.where(F.col("detector_name") == name).select(*ds.by)
        model.restrict(groups).save(f"{path}/{name}")
    result.scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    if result.profile is not None:
        result.profile.write.mode("overwrite").parquet(f"{path}/profile")
    meta = {"dataset": ds.name, "by": ds.by, "key": ds.key, "features": ds.features,
            "detectors": sorted(result.models)}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
        .json(f"{path}/meta")


def load_best(spark, path: str) -> tuple[dict, DataFrame, dict[str, FittedDetector], DataFrame, DataFrame | None]:
    """(meta, selection, models, scaler, profile) of a promoted ``best_model`` folder."""
    meta = json.loads(spark.read.json(f"{path}/meta").collect()[0]["meta"])
    sel = spark.read.parquet(f"{path}/selection")
    models = {name: FittedDetector.load(spark, f"{path}/{name}") for name in meta["detectors"]}
    scaler = spark.read.parquet(f"{path}/scaler")
    try:
        profile = spark.read.parquet(f"{path}/profile")
    except Exception:  # a model saved without a profile falls back to the batch baseline
        profile = None
    return meta, sel, models, scaler, profile


def score_saved(spark, path: str, new_rows: DataFrame, label_col: str | None = "label",
                order_col: str | None = None, incidents: DataFrame | None = None,
                top_k: int = 5, rule: str | None = None) -> GridResult:
    """Score new rows with a promoted model without refitting: saved scaler and each group's
    winning detector, then metrics and root causes against the saved profile (or the
    predicted-normal baseline when none was saved).

    ``rule`` is the threshold rule for all groups; without it each group keeps the rule of
    its winning run. Thresholds come from the new scores."""
    meta, sel, models, scaler, profile = load_best(spark, path)
    by, key, feats = meta["by"], meta["key"], meta["features"]
    ok = rows_without_nulls(new_rows, feats)
    scaled = materialize(scaler_transform(ok.select(*by, key, *feats), scaler, feats, by))
    parts = []
    for name, model in models.items():
        won = sel.where(F.col("detector_name") == name)
        won = won.select(*by, (F.lit(rule) if rule else F.col("threshold_strategy")).alias("rule"))
        s = materialize(model.score(scaled.join(won, on=by, how="left_semi")))
        rules = [rule] if rule else sorted(r["rule"] for r in won.select("rule").distinct().collect())
        if not rules:
            continue
        th = rule_thresholds(model, s, by, rules).join(won, on=[*by, "rule"], how="left_semi")
        parts.append(s.join(th, on=by).select(
            *by, key, F.lit(name).alias("detector_name"), "rule", "anomaly_score", "threshold",
            F.coalesce(F.col("anomaly_score") > F.col("threshold"), F.lit(False)).cast("int").alias("prediction")))
    if not parts:
        raise ValueError(f"{path} holds no chosen model")
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds = preds.withColumn("run_id", F.lit("saved_model")) \
        .withColumn("_det_pos", F.lit(0)).withColumn("_rule_pos", F.lit(0))
    if label_col:
        preds = preds.join(new_rows.select(*by, key, F.col(label_col).cast("int").alias("label")), on=[*by, key],
                           how="left")
    else:
        preds = preds.withColumn("label", F.lit(None).cast("int"))
    preds = materialize(preds)
    ds = Dataset(meta["dataset"], new_rows, None, by, key, feats, label_col, order_col, incidents)
    if profile is not None:
        ds.train = None
        result = _evaluate_with_profile(ds, preds, profile, scaler, models, top_k)
    else:
        result = _evaluate(ds, preds, [], ["default"], scaled.select(*by).distinct(), scaler, models, True, top_k,
                           True)
    return result


def _evaluate_with_profile(ds: Dataset, preds: DataFrame, profile: DataFrame, scaler: DataFrame, models: dict,
                           top_k: int) -> GridResult:
    """The tail of the pipeline against a saved root-cause profile."""
    by, key = ds.by, ds.key
    run_keys = [*by, "run_id"]
    labelled = preds.where(F.col("label").isNotNull())
    det = metrics.detection_metrics(labelled, by=[*run_keys, "detector_name"])
    rank = metrics.ranking_metrics(labelled, "anomaly_score", "label", run_keys)
    raw = ds.test.select(*by, key, *ds.features)
    flagged = preds.where(F.col("prediction") == 1).join(raw, on=[*by, key])
    extra = [ds.order_col] if ds.order_col and ds.order_col != key else []
    contrib = materialize(rca.contributions_wide(flagged.select(*run_keys, key, *extra, *ds.features), profile,
                                                 ds.features, by))
    root = rca.root_causes_global(contrib, preds.select(*run_keys), ds.features, run_keys, top_k)
    seg_causes = matches = None
    hit = None
    if ds.order_col:
        segs, members = rca.anomaly_segments(contrib.select(*run_keys, ds.order_col), run_keys, ds.order_col)
        seg_causes = materialize(rca.root_causes_by_segment(contrib.join(members, on=[*run_keys, ds.order_col]),
                                                            segs, ds.features, run_keys, top_k))
        if ds.incidents is not None:
            inc = ds.incidents.join(preds.select(*run_keys).distinct(), on=by)
            matches = materialize(rca.match_incidents(inc, seg_causes, run_keys))
            hit = rca.rca_hit_rate(matches, run_keys).select(*run_keys, F.col("hit_rate").alias("rca_hit_at_k"))
            hit = hit.join(contrib.select(*run_keys).distinct(), on=run_keys, how="left_semi")
    board = preds.select(*run_keys, "detector_name", "rule").distinct().join(det.drop("accuracy"),
                                                                    on=[*run_keys, "detector_name"], how="left") \
        .join(rank.select(*run_keys, "roc_auc", "pr_auc"), on=run_keys, how="left")
    board = board.join(hit, on=run_keys, how="left") if hit is not None else \
        board.withColumn("rca_hit_at_k", F.lit(None).cast("double"))
    board = board.select(*by, F.lit(0).alias("position"), "run_id", F.lit("success").alias("status"),
                         "detector_name", F.col("rule").alias("threshold_strategy"), *BOARD_METRICS,
                         F.lit(int(top_k)).alias("top_k"), F.lit(None).cast("string").alias("error"))
    return GridResult(materialize(board), preds, seg_causes, matches, root, models, scaler, profile)


def quarantined(ds: Dataset) -> DataFrame:
    """Rows left out of detection because a feature is null or NaN."""
    return rows_with_nulls(ds.test, ds.features)
