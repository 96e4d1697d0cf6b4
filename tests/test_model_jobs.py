"""Laws of the model jobs on sf0.01 (stages are stored and reused across tests)."""

import math

import pytest
from pyspark.sql import functions as F

from riskweave.models import gbt, jobs
from riskweave.models.curves import early_stopping_point
from tests.oracle import duckdb_rows


def _count(sql, d):
    return int(duckdb_rows(sql, d).iloc[0, 0])


def test_train_and_score_rows_and_range(spark, sf001):
    scored = jobs.train_and_score(spark, sf001)
    assert scored.count() == _count("SELECT count(*) FROM application_train", sf001)
    bad = scored.filter((F.col("PD") < 0) | (F.col("PD") > 1) | F.col("PD").isNull()).count()
    assert bad == 0


def test_reload_scores_exactly(spark, sf001):
    first = {r.SK_ID_CURR: r.PD for r in jobs.score_saved_model(spark, sf001).collect()}
    second = {r.SK_ID_CURR: r.PD for r in jobs.score_saved_model(spark, sf001).collect()}
    assert first == second
    assert len(first) == _count("SELECT count(*) FROM application_test", sf001)


def test_shap_adds_up_to_log_odds(spark, sf001):
    shap = jobs.shap_attribution(spark, sf001)
    totals = shap.groupBy("SK_ID_CURR").agg((F.first("base_value") + F.sum("shap")).alias("m"), F.count("*").alias("k"))
    pd_ = jobs.train_and_score(spark, sf001).select("SK_ID_CURR", "PD")
    rows = totals.join(pd_, "SK_ID_CURR").collect()
    assert rows and all(r.k == 64 for r in rows)
    for r in rows:
        p = min(max(r.PD, 1e-15), 1 - 1e-15)
        assert r.m == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_cross_validated_predictions_laws(spark, sf001):
    cvp = jobs.cross_validated_predictions(spark, sf001)
    counts = {r.split: r["count"] for r in cvp.groupBy("split").count().collect()}
    assert counts["oof"] == _count("SELECT count(*) FROM train_markup WHERE SAMPLE = 'TRAIN'", sf001)
    assert counts["oos"] == _count("SELECT count(*) FROM train_markup WHERE SAMPLE = 'OOS'", sf001)
    assert counts["test"] == _count("SELECT count(*) FROM application_test", sf001)
    assert cvp.groupBy("SK_ID_CURR", "split").count().filter("count > 1").count() == 0


def test_fold_metrics_summary_rows(spark, sf001):
    rows = {r.fold: r for r in jobs.fold_metrics(spark, sf001).collect()}
    assert sorted(rows) == ["0", "1", "2", "3", "4", "MEAN", "OVERALL", "STD"]
    vals = [rows[str(f)].valid_roc_auc for f in range(5)]
    assert rows["MEAN"].valid_roc_auc == pytest.approx(sum(vals) / 5)
    m = sum(vals) / 5
    assert rows["STD"].valid_roc_auc == pytest.approx(math.sqrt(sum((v - m) ** 2 for v in vals) / 5))
    cv = jobs.cv_score(spark, sf001).first()
    assert cv.cv_score == pytest.approx(rows["MEAN"].valid_roc_auc)
    assert cv.fold_auc == pytest.approx(vals)


def test_importance_shares_and_cutoff(spark, sf001):
    imp = sorted(jobs.feature_importance(spark, sf001).collect(), key=lambda r: r.rank)
    assert len(imp) == 64
    assert sum(r.importance_ratio for r in imp) == pytest.approx(1.0)
    assert imp[-1].cumulative_importance == pytest.approx(1.0)
    cut = jobs.importance_cutoff(spark, sf001).first()
    first_above = min(r.rank for r in imp if r.cumulative_importance > 0.9)
    assert cut.n_features == first_above
    assert cut.features == [r.feature for r in imp[:first_above]]


def test_early_stopping_rule(spark):
    # A fixed validation curve made up for the test: best at round 3, then no strict gain.
    aucs = [0.5, 0.6, 0.7, 0.7, 0.69] + [0.65] * 40
    curve = spark.createDataFrame([(i + 1, a) for i, a in enumerate(aucs)], "round int, auc double")
    row = early_stopping_point(curve, patience=30).first()
    assert (row.best_round, row.best_auc, row.stop_round) == (3, 0.7, 33)
    short = spark.createDataFrame([(1, 0.5), (2, 0.6)], "round int, auc double")
    row = early_stopping_point(short, patience=30).first()
    assert (row.best_round, row.stop_round) == (2, 2)


def test_leaf_size_is_lowered_but_never_raised():
    settings = gbt.DEFAULT
    assert gbt.leaf_size(settings, gbt.REFERENCE_TRAIN_ROWS // 10) == 186
    assert gbt.leaf_size(settings, 100 * gbt.REFERENCE_TRAIN_ROWS) == settings.min_leaf


def test_cv_score_takes_features_and_learner(spark, sf0001):
    small = gbt.Settings(n_trees=2, leaves=4)
    one = jobs.cv_score(spark, sf0001, ["EXT_SOURCE_2", "EXT_SOURCE_3"], small).first()
    other = jobs.cv_score(spark, sf0001, ["AMT_CREDIT"], small).first()
    assert len(one.fold_auc) == len(other.fold_auc) == 5 and one.fold_auc != other.fold_auc


def test_model_is_no_worse_than_two_outside_scores(spark, sf01):
    """On OOS rows the model may rank at most 0.03 below the mean of two external scores."""
    plain = "(1 - coalesce(EXT_SOURCE_2, 0.5)) * (1 - coalesce(EXT_SOURCE_3, 0.5))"
    outside = jobs.design_matrix(spark, sf01).selectExpr("SK_ID_CURR", f"{plain} AS outside")
    for scored in (
        jobs.train_and_score(spark, sf01).filter("SAMPLE = 'OOS'").select("SK_ID_CURR", "TARGET", F.col("PD").alias("score")),
        jobs.cross_validated_predictions(spark, sf01).filter("split = 'oos'").select("SK_ID_CURR", "TARGET", "score"),
    ):
        both = scored.join(outside, "SK_ID_CURR").toPandas()
        label = both.TARGET == 1
        auc = [(both[c].rank()[label].sum() - label.sum() * (label.sum() + 1) / 2) / label.sum() / (~label).sum() for c in ("score", "outside")]
        assert label.sum() >= 100 and auc[0] >= auc[1] - 0.03
