"""Score reports against DuckDB reference SQL, plus bootstrap and fold properties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskweave.plans import evaluation as ev
from tests.oracle import duckdb_rows

KEYS = {
    "roc_auc": ["SAMPLE"],
    "average_precision": ["SAMPLE"],
    "roc_curve": ["SAMPLE", "threshold"],
    "pr_curve": ["SAMPLE", "threshold"],
    "brier_score": ["SAMPLE"],
    "default_rates": ["SAMPLE"],
    "calibration_curve": ["bin"],
    "score_density": ["TARGET", "bin"],
    "age_terciles": ["SK_ID_CURR"],
    "loan_term_bins": ["SK_ID_CURR"],
}


def _normal_halfwidth(rows, z):
    n = len(rows)
    pd_ = [r[0] for r in rows]
    y = [float(r[1]) for r in rows]

    def var(xs):
        m = sum(xs) / len(xs)
        return sum((x - m) ** 2 for x in xs) / len(xs)

    return z * math.sqrt(var(pd_) / n + var(y) / n)


def test_bootstrap_report_within_normal_tolerance(spark, sf001):
    rep = {(r.SAMPLE, r.confidence_level): r for r in ev.bootstrap_report(spark, sf001).collect()}
    scored = ev.by_sample(ev.stand_in_scores(spark, sf001)).select("SAMPLE", "PD", "TARGET").collect()
    for sample in ev.SAMPLES:
        rows = [(r.PD, r.TARGET) for r in scored if r.SAMPLE == sample]
        for level, z in ((95, 1.96), (99, 2.576)):
            r = rep[(sample, level)]
            h = _normal_halfwidth(rows, z)
            assert abs(r.ci_lower - (r.observed_diff - h)) <= 0.2 * h
            assert abs(r.ci_upper - (r.observed_diff + h)) <= 0.2 * h
            assert r.significant == (r.ci_lower > 0 or r.ci_upper < 0)


def test_bootstrap_is_seeded_and_partition_free(spark, sf001):
    a = ev.bootstrap_mean_difference(spark, sf001).collect()
    scored = ev.stand_in_scores(spark, sf001).repartition(3)
    b = ev.bootstrap_difference_report(scored, levels=(95,), samples=("ALL",)).collect()
    assert a[0].ci_lower == pytest.approx(b[0].ci_lower, abs=1e-12)
    assert a[0].ci_upper == pytest.approx(b[0].ci_upper, abs=1e-12)


def test_segment_backtest_counts_and_tolerance(spark, sf01):
    """Bounds lie near the normal interval wherever a segment has enough rows or defaults for one."""
    rows = ev.segment_backtest(spark, sf01).collect()
    train = ev.term_bin_columns(ev.training_rows(spark, sf01)).select("SK_ID_CURR", "CRED_TERM_BIN")
    binned = ev.age_terciles(spark, sf01).join(train, "SK_ID_CURR")
    oos = ev.stand_in_scores(spark, sf01).filter("SAMPLE = 'OOS'").select("SK_ID_CURR", "PD", "TARGET").join(binned, "SK_ID_CURR").toPandas()
    terms = oos[oos["CRED_TERM_BIN"] < 40]
    segments = {("AGE", s): part for s, part in oos.groupby("DAYS_BIRTH_BIN")}
    segments |= {("TERM", str(int(s))): part for s, part in terms.groupby("CRED_TERM_BIN")}
    assert {(r.kind, r.segment) for r in rows} == set(segments)
    checked = set()
    for r in rows:
        part = segments[r.kind, r.segment]
        assert r.n == len(part) and r.default_rate == pytest.approx(part["TARGET"].mean()) and r.mean_pd == pytest.approx(part["PD"].mean())
        bounds = {"TARGET": (r.default_rate, r.rate_lo, r.rate_hi), "PD": (r.mean_pd, r.pd_lo, r.pd_hi)}
        enough = {"TARGET": part["TARGET"].sum() >= 30, "PD": r.n >= 50}
        for column, (mean, lo, hi) in bounds.items():
            if enough[column]:
                checked.add((r.kind, column))
                h = 2.576 * part[column].std(ddof=0) / math.sqrt(r.n)
                assert abs(lo - (mean - h)) <= 0.25 * h and abs(hi - (mean + h)) <= 0.25 * h
    assert checked >= {("AGE", "TARGET"), ("AGE", "PD"), ("TERM", "PD")}


def test_stratified_folds_balance_and_stability(spark, sf001):
    folds = ev.stratified_folds(spark, sf001)
    sizes = folds.groupBy("TARGET", "fold").count().collect()
    for t in {r.TARGET for r in sizes}:
        counts = [r["count"] for r in sizes if r.TARGET == t]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    first = {r.SK_ID_CURR: r.fold for r in folds.collect()}
    shuffled = ev.assign_folds(
        ev.training_rows(spark, sf001).filter(F.col("SAMPLE") == "TRAIN").select("SK_ID_CURR", "TARGET").repartition(7),
        "SK_ID_CURR", "TARGET", 5, 42,
    )
    assert {r.SK_ID_CURR: r.fold for r in shuffled.collect()} == first
    n_train = duckdb_rows("SELECT count(*) AS n FROM train_markup WHERE SAMPLE = 'TRAIN'", sf001)["n"][0]
    assert len(first) == n_train


def test_approx_terciles_rank_error(spark, sf001):
    vals = sorted(r.DAYS_BIRTH for r in ev.training_rows(spark, sf001).collect() if r.DAYS_BIRTH is not None)
    n = len(vals)
    for r in ev.approx_age_terciles(spark, sf001).collect():
        le = sum(v <= r.edge for v in vals) / n
        lt = sum(v < r.edge for v in vals) / n
        assert le >= r.q - 0.01 and lt <= r.q + 0.01
