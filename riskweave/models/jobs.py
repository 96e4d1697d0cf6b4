"""Model jobs over a folder of credit sources: fit, store, score, cross-validate, report."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.models import gbt, stages
from riskweave.models.design import SHORT_LIST, design_matrix as design_rows, test_matrix
from riskweave.models.store import check_features, load_model, stored_features, update_metadata
from riskweave.operators import metrics
from riskweave.plans import evaluation as ev
from riskweave.session import output_root, path_exists, run_key, stored_once
from riskweave.sources.reader import load_sources

EXPORT_DATASETS = ("oof", "oos", "test")


def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training applications with TARGET, SAMPLE and the 64 short-list features."""
    return design_rows(spark, source_dir)


def train_and_score(
    spark: SparkSession, source_dir: str, creator: str | None = None, cv_score: float | None = None, lb_score: float | None = None
) -> DataFrame:
    """Fit the default model on TRAIN rows, store it with metadata, score every training row.

    ``creator``, ``cv_score`` and ``lb_score`` go into the metadata, also of a model that is
    already stored.
    """
    scores = stages.default_scores(spark, source_dir)
    given = {"creator": creator, "cv_score": cv_score, "lb_score": lb_score}
    update_metadata(spark, stages.default_model(spark, source_dir), {k: v for k, v in given.items() if v is not None})
    return scores


def model_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    _, meta = stages.stored_default(spark, source_dir)
    return meta


def score_saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the stored default model and score the test applications with its feature list."""
    path = stages.default_model(spark, source_dir)
    model, meta = load_model(spark, path)
    features = stored_features(meta)
    test = test_matrix(spark, source_dir, SHORT_LIST)
    check_features(test, features)
    scored = gbt.predict(model, test.select("SK_ID_CURR", *features), keep=("SK_ID_CURR",))
    return stored_once(f"{output_root(spark)}/scored_test/{run_key(path)}", scored)


def cross_validated_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-fold score per TRAIN row; fold-mean scores for OOS and test rows."""
    preds = stages.cv_predictions(spark, source_dir)
    oof = preds.filter(F.col("part") == "valid").select("SK_ID_CURR", F.lit("oof").alias("split"), "TARGET", "score")
    mean = (
        preds.filter(F.col("part").isin("oos", "test"))
        .groupBy("SK_ID_CURR", "part")
        .agg(F.first("TARGET", ignorenulls=True).alias("TARGET"), F.avg("score").alias("score"))
        .select("SK_ID_CURR", F.col("part").alias("split"), "TARGET", "score")
    )
    return oof.unionByName(mean)


def _split_scores(spark, source_dir, split: str) -> DataFrame:
    return cross_validated_predictions(spark, source_dir).filter(F.col("split") == split)


def test_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold-mean default probability of every test applicant, written as a headed CSV."""
    sub = _split_scores(spark, source_dir, "test").select("SK_ID_CURR", F.col("score").alias("TARGET"))
    out = f"{output_root(spark)}/submission/{run_key(stages.cv_dir(spark, source_dir))}"
    return stored_once(out, sub, "csv")


def export_predictions(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """One dataset of cross-validated scores keyed by applicant, written as a headed CSV."""
    if dataset not in EXPORT_DATASETS:
        raise ValueError(f"dataset must be one of {EXPORT_DATASETS}, got {dataset!r}")
    rows = _split_scores(spark, source_dir, dataset).select(
        "SK_ID_CURR", F.lit(dataset).alias("dataset"), F.col("score").alias("predictions")
    )
    out = f"{output_root(spark)}/predictions/{run_key(stages.cv_dir(spark, source_dir))}/{dataset}"
    return stored_once(out, rows, "csv")


def prediction_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return export_predictions(spark, source_dir, "oof").unionByName(export_predictions(spark, source_dir, "oos"))


def _metric_rows(scores: DataFrame, groups) -> DataFrame:
    return metrics.auc_and_ap(metrics.score_steps(scores, groups, "score", "TARGET"), groups)


def fold_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fold, MEAN, STD and OVERALL ROC-AUC and average precision on train, valid and OOS."""
    preds = stages.cv_predictions(spark, source_dir).filter(F.col("part").isin("train", "valid", "oos"))
    per_fold = _metric_rows(preds, ["fold", "part"])
    wide = per_fold.groupBy(F.col("fold").cast("string").alias("fold")).pivot("part", ["train", "valid", "oos"]).agg(
        F.first("roc_auc").alias("roc_auc"), F.first("average_precision").alias("pr_auc")
    )
    cols = [f"{p}_{m}" for p in ("train", "valid", "oos") for m in ("roc_auc", "pr_auc")]
    wide = wide.select("fold", *cols)
    mean = wide.agg(*[F.avg(c).alias(c) for c in cols]).select(F.lit("MEAN").alias("fold"), *cols)
    std = wide.agg(*[F.stddev_pop(c).alias(c) for c in cols]).select(F.lit("STD").alias("fold"), *cols)
    cv = cross_validated_predictions(spark, source_dir)
    pooled = (
        preds.filter(F.col("part") == "train").select(F.lit("train").alias("part"), "TARGET", "score")
        .unionByName(cv.filter(F.col("split") == "oof").select(F.lit("valid").alias("part"), "TARGET", "score"))
        .unionByName(cv.filter(F.col("split") == "oos").select(F.lit("oos").alias("part"), "TARGET", "score"))
    )
    overall = _metric_rows(pooled, ["part"]).groupBy().pivot("part", ["train", "valid", "oos"]).agg(
        F.first("roc_auc").alias("roc_auc"), F.first("average_precision").alias("pr_auc")
    )
    overall = overall.select(F.lit("OVERALL").alias("fold"), *cols)
    return wide.unionByName(mean).unionByName(std).unionByName(overall)


def model_eval_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC and PR points for pooled fold training parts, out-of-fold and OOS scores."""
    preds = stages.cv_predictions(spark, source_dir)
    cv = cross_validated_predictions(spark, source_dir)
    pooled = (
        preds.filter(F.col("part") == "train").select(F.lit("train").alias("split"), "TARGET", "score")
        .unionByName(cv.filter(F.col("split").isin("oof", "oos")).select("split", "TARGET", "score"))
    )
    pts = metrics.curve_points(metrics.score_steps(pooled, ["split"], "score", "TARGET"), ["split"], "score")
    return pts.filter((F.col("P") > 0) & (F.col("N") > 0)).select("split", "threshold", "fpr", "tpr", "precision", "recall")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean raw split gain per feature over the fold models, ranked, with shares."""
    gains = stages.cv_gains(spark, source_dir)
    mean = gains.groupBy("feature").agg(F.avg("gain").alias("importance"))
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    # One row per model feature: a global window over this small table is intended.
    ranked = mean.select(
        "feature",
        F.row_number().over(order).cast("int").alias("rank"),
        "importance",
        (F.col("importance") / F.sum("importance").over(total)).alias("importance_ratio"),
    )
    return ranked.withColumn("cumulative_importance", F.sum("importance_ratio").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)))


def importance_cutoff(spark: SparkSession, source_dir: str, threshold: float = 0.9) -> DataFrame:
    """Fewest top-ranked features whose cumulative gain share is strictly above ``threshold``."""
    imp = feature_importance(spark, source_dir)
    cut = imp.agg(F.min(F.when(F.col("cumulative_importance") > threshold, F.col("rank"))).alias("n"))
    chosen = imp.join(F.broadcast(cut), F.col("rank") <= F.col("n"))
    return chosen.groupBy().agg(
        F.lit(float(threshold)).alias("threshold"),
        F.first("n").cast("int").alias("n_features"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "feature"))), lambda s: s["feature"]).alias("features"),
    )


def cv_score(spark: SparkSession, source_dir: str, features=SHORT_LIST, settings: gbt.Settings = gbt.DEFAULT) -> DataFrame:
    """Mean and population spread of fold validation ROC-AUC, plus OOS ROC-AUC of the full fit.

    ``features`` and ``settings`` say what is fitted, by default the default model. A fold that
    lacks one of the classes has no ROC-AUC, and then mean and spread are NULL too.
    """
    preds = stages.cv_predictions(spark, source_dir, settings=settings, features=features).filter(F.col("part") == "valid")
    folds = _metric_rows(preds, ["fold"]).select("fold", "roc_auc")
    full = stages.default_scores(spark, source_dir, settings, features).filter(F.col("SAMPLE") == "OOS")
    full = full.select(F.lit(1).alias("g"), "TARGET", F.col("PD").alias("score"))
    oos = _metric_rows(full, ["g"]).select(F.col("roc_auc").alias("oos_score"))
    all_defined = F.count("roc_auc") == F.count(F.lit(1))
    agg = folds.groupBy().agg(
        F.when(all_defined, F.avg("roc_auc")).alias("cv_score"),
        F.when(all_defined, F.stddev_pop("roc_auc")).alias("cv_std"),
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "roc_auc"))), lambda s: s["roc_auc"]).alias("fold_auc"),
    )
    # Both sides are global aggregates of exactly one row.
    return _one_row_join(agg, oos).select("cv_score", "cv_std", "oos_score", "fold_auc")


def oos_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reliability bins and Brier score of the default model's OOS probabilities."""
    oos = stages.default_scores(spark, source_dir).filter(F.col("SAMPLE") == "OOS")
    bins = metrics.calibration_table(oos, "PD", "TARGET")
    brier = oos.agg(F.avg(F.pow(F.col("PD") - F.col("TARGET"), 2)).alias("brier"))
    return _one_row_join(bins, brier)


def _model_scored_rows(spark, source_dir) -> DataFrame:
    scores = stages.default_scores(spark, source_dir).select("SK_ID_CURR", "PD")
    rows = ev.training_rows(spark, source_dir).select("SK_ID_CURR", "TARGET", "SAMPLE", "DAYS_BIRTH", "AMT_CREDIT", "AMT_ANNUITY")
    return rows.join(scores, "SK_ID_CURR", "inner")


def model_bootstrap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.bootstrap_difference_report(_model_scored_rows(spark, source_dir))


def model_segment_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    train = load_sources(spark, source_dir).application_train
    return ev.segment_backtest_report(train, _model_scored_rows(spark, source_dir))


def _one_row_join(left: DataFrame, single: DataFrame) -> DataFrame:
    """Append the columns of a one-row global aggregate to every row of ``left``."""
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(single.withColumn("_one", F.lit(1))), "_one").drop("_one")


# ----- curves and attributions


def _tuned_fit_dir(spark, source_dir, settings) -> str:
    return stages.default_model(spark, source_dir, settings)


def learning_curve(spark: SparkSession, source_dir: str, settings=gbt.TUNED) -> DataFrame:
    """Train (TRAIN rows) and valid (OOS rows) ROC-AUC after each boosting round."""
    from riskweave.models.curves import learning_curve_table

    path = stages.default_model(spark, source_dir, settings)
    model, _ = load_model(spark, path)
    rows = design_rows(spark, source_dir).filter(F.col("SAMPLE").isin("TRAIN", "OOS")).withColumn(
        "split", F.when(F.col("SAMPLE") == "TRAIN", F.lit("train")).otherwise(F.lit("valid"))
    )
    return stored_once(f"{output_root(spark)}/learning_curve/{run_key(path)}", learning_curve_table(model, rows))


def early_stopping(spark: SparkSession, source_dir: str, patience: int = 30) -> DataFrame:
    from riskweave.models.curves import early_stopping_point

    valid = learning_curve(spark, source_dir).filter(F.col("split") == "valid")
    return early_stopping_point(valid, patience)


def shap_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per TRAIN/OOS applicant and feature: TreeSHAP value of the default model's log-odds."""
    from riskweave.models.attribution import shap_long

    path = stages.default_model(spark, source_dir)
    model, _ = load_model(spark, path)
    rows = design_rows(spark, source_dir).filter(F.col("SAMPLE").isin("TRAIN", "OOS"))
    return stored_once(f"{output_root(spark)}/shap/{run_key(path)}", shap_long(model, rows))


def shap_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from riskweave.models.attribution import shap_summary_table

    return shap_summary_table(shap_attribution(spark, source_dir))


# ----- selection, curves over settings, tuning


def _workbench(spark, source_dir, features, max_bins: int = gbt.DEFAULT.max_bins, n_folds: int = 5):
    from riskweave.models.selection import Workbench

    dm = design_rows(spark, source_dir, features)
    return Workbench(spark, dm.filter(F.col("SAMPLE") == "TRAIN"), dm.filter(F.col("SAMPLE") == "OOS"), k=n_folds, max_bins=max_bins)


def _kept(spark, source_dir, name: str, parts: list, make, schema: str) -> DataFrame:
    """The table that ``make`` returns rows for, made once for the same data and ``parts`` (settings)."""
    path = f"{output_root(spark)}/{name}/{stages.stage_key(spark, source_dir, *parts)}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame(make(), schema).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def candidate_features(spark, source_dir) -> list[str]:
    from riskweave.plans.feature_table import feature_tables_stage

    train, _ = feature_tables_stage(spark, source_dir)
    return [c for c in train.columns if c not in ("SK_ID_CURR", "TARGET", "SAMPLE")]


def gain_feature_selection(spark: SparkSession, source_dir: str, min_features: int = 50) -> DataFrame:
    """Backward elimination by split gain over every feature-table column; the history is stored."""
    from riskweave.models.selection import HISTORY_SCHEMA, gain_elimination

    def rounds():
        features = candidate_features(spark, source_dir)
        return gain_elimination(_workbench(spark, source_dir, features, gbt.SELECTION.max_bins), features, gbt.SELECTION, min_features)

    return _kept(spark, source_dir, "selection/gain", [asdict(gbt.SELECTION), min_features], rounds, HISTORY_SCHEMA)


def permutation_feature_selection(spark: SparkSession, source_dir: str, start=None, min_features: int = 20) -> DataFrame:
    """Backward elimination by permutation importance, from the last gain-selection round."""
    from riskweave.models.selection import HISTORY_SCHEMA, permutation_elimination

    if start is None:
        last = gain_feature_selection(spark, source_dir).orderBy(F.desc("round")).first()
        start = list(last["features"])

    def rounds():
        return permutation_elimination(_workbench(spark, source_dir, start, gbt.SELECTION.max_bins), start, gbt.SELECTION, min_features)

    return _kept(spark, source_dir, "selection/permutation", [asdict(gbt.SELECTION), min_features, list(start)], rounds, HISTORY_SCHEMA)


def selected_feature_list(spark: SparkSession, source_dir: str, size: int = 99, history: DataFrame | None = None) -> DataFrame:
    """The features of one stored selection round, one per row, ready to train on.

    The round has the most features among those with at most ``size``, or else the fewest of all.
    """
    history = gain_feature_selection(spark, source_dir) if history is None else history
    fits = F.col("n_features") <= size
    chosen = history.orderBy(F.desc(fits), F.when(fits, -F.col("n_features")).otherwise(F.col("n_features")), "round").limit(1)
    return chosen.select("round", "n_features", "cv_score", "oos_score", F.explode("features").alias("feature"))


def permutation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC-AUC lost per short-list feature when shuffled, over 3 shuffles and 2 halves."""
    from riskweave.models.selection import permutation_importance as perm

    return perm(_workbench(spark, source_dir, SHORT_LIST), SHORT_LIST, gbt.DEFAULT)


def validation_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean train and validation ROC-AUC over five folds for seven row-subsampling rates."""
    from riskweave.models.selection import SUBSAMPLE_RATES, validation_curve_rows

    def rows():
        return validation_curve_rows(_workbench(spark, source_dir, SHORT_LIST), SHORT_LIST, gbt.TUNED)

    parts = [asdict(gbt.TUNED), list(SUBSAMPLE_RATES), list(SHORT_LIST)]
    return _kept(spark, source_dir, "validation_curve", parts, rows, "subsample double, train_auc double, valid_auc double")


def hyperparameter_search_budget(spark: SparkSession, source_dir: str, n_trials: int = 200, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Search seven learner settings; each trial is scored by early-stopped cross-validation."""
    from riskweave.models.selection import run_trials

    return run_trials(_workbench(spark, source_dir, SHORT_LIST, n_folds=n_folds), SHORT_LIST, n_trials, seed)


def hyperparameter_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole search of 200 trials over five folds, without the scores of the single folds."""
    return hyperparameter_search_budget(spark, source_dir).drop("fold_auc")


def model_evaluation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validation bundle of the default model as one long table (section, item, metric, value)."""
    def long(df: DataFrame, section: str, item: str, metrics_cols) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics_cols])).alias("_m"),
        ).select("section", "item", "_m.metric", "_m.value")

    fm = fold_metrics(spark, source_dir)
    parts = [
        long(fm, "fold_metrics", "fold", [c for c in fm.columns if c != "fold"]),
        long(feature_importance(spark, source_dir), "feature_importance", "feature", ["rank", "importance", "importance_ratio", "cumulative_importance"]),
        long(model_eval_curves(spark, source_dir).withColumn("item", F.concat_ws(" ", "split", "threshold")), "curves", "item", ["fpr", "tpr", "precision", "recall"]),
        long(shap_summary(spark, source_dir), "shap_summary", "feature", ["rank", "mean_abs_shap"]),
        long(oos_calibration(spark, source_dir), "calibration", "bin", ["n", "mean_score", "fraction_positive", "brier"]),
        long(model_bootstrap_report(spark, source_dir).withColumn("item", F.concat_ws(" ", "SAMPLE", "confidence_level")), "bootstrap", "item", ["observed_diff", "ci_lower", "ci_upper"]),
        long(model_segment_backtest(spark, source_dir).withColumn("item", F.concat_ws(" ", "kind", "segment")), "segment_backtest", "item", ["n", "default_rate", "rate_lo", "rate_hi", "mean_pd", "pd_lo", "pd_hi"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
