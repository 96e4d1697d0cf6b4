"""Boosted trees: equal results for any number of tasks, missing values, limits of a tree."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from riskweave.models import binning, boosting, gbt
from riskweave.models.trees import nodes_of


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up applicants: a missing value of ``a`` is as good a sign as a high one.
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=4000), rng.integers(0, 5, 4000)
    missing = rng.random(4000) < 0.2
    odds = 2 * np.where(missing, 1.5, a) + (b == 3) - 1
    label = rng.random(4000) < 1 / (1 + np.exp(-odds))
    data = [(i, int(y), None if m else float(v), f"v{w}") for i, (y, m, v, w) in enumerate(zip(label, missing, a, b))]
    return spark.createDataFrame(data, "SK_ID_CURR long, TARGET long, `a + b` double, kind string").cache()


SETTINGS = gbt.Settings(n_trees=20, learning_rate=0.2, leaves=9, min_leaf=50, scale_min_leaf=False, feature_fraction=1.0)


def test_large_fits_of_the_same_rows_share_one_stage(rows, monkeypatch):
    codes = gbt.with_codes(rows, gbt.learn_bins(rows, ["a + b", "kind"], ["kind"], 63)).withColumn("half", F.col("SK_ID_CURR") % 2)
    fits = {h: (SETTINGS.with_(n_trees=5 + h), F.col("half") != h) for h in range(2)}
    alone = gbt.fit_each(codes, [0, 1], fits)
    monkeypatch.setattr(boosting, "CELLS_PER_TASK", 2000)
    stages, grow = [], gbt.grow
    monkeypatch.setattr(gbt, "grow", lambda *args: stages.append(args) or grow(*args))
    together = gbt.fit_each(codes, [0, 1], fits)
    assert len(stages) == 1
    for h in range(2):
        assert together[h].n_trees == alone[h].n_trees == 5 + h
        for name in ("feature", "threshold", "left", "count"):
            assert (getattr(together[h], name) == getattr(alone[h], name)).all()
        assert np.allclose(together[h].value, alone[h].value)


def test_tasks_of_a_fit_do_not_wait_for_each_other(rows, monkeypatch):
    monkeypatch.setattr(boosting, "CELLS_PER_TASK", 2000)
    start = time.monotonic()
    gbt.fit(rows, ["a + b", "kind"], ["kind"], SETTINGS.with_(n_trees=40))
    assert time.monotonic() - start < 40, "an exchange takes far less than a second"


def test_arrays_add_up_over_a_folder(tmp_path):
    totals = [boosting.FolderTotal(fs.LocalFileSystem(), str(tmp_path), task, 3) for task in range(3)]

    def steps(task):
        return [totals[task](np.full((2, 2), 10.0**task) * step) for step in range(5)]

    with ThreadPoolExecutor(3) as pool:
        for results in pool.map(steps, range(3)):
            assert all((result == 111 * step).all() for step, result in enumerate(results))
    assert len(list(tmp_path.iterdir())) == 3, "only the files of the last step are left"


def test_histograms_of_pairs_are_those_of_single_features(monkeypatch):
    rng = np.random.default_rng(3)
    codes, label = rng.integers(0, 9, (3000, 5)).astype(np.uint8), rng.integers(0, 2, 3000).astype(float)
    grown = []
    for least in (100, 10**9):
        monkeypatch.setattr(boosting, "ROWS_FOR_PAIRS", least)
        grower = boosting.Grower(codes, label, np.ones(3000), SETTINGS.with_(max_bins=8), 20, lambda values: values, 0)
        next(grower.trees())
        grown.append(grower._histogram(np.arange(2500)))
    assert np.allclose(*grown)


def test_limits_and_missing_values(rows):
    forest = gbt.fit(rows, ["a + b", "kind"], ["kind"], SETTINGS).forest
    leaves = (nodes_of(forest).groupby("tree")["feature"].agg(lambda f: (f < 0).sum()))
    assert leaves.max() == 9 and nodes_of(forest)["count"].min() >= 50
    root = forest.feature[0, 0] == 0 and not forest.missing_left[0, 0]
    assert root, "missing values belong with the high ones"


def test_scores_separate_and_are_calibrated(rows):
    model = gbt.fit(rows.filter("SK_ID_CURR % 2 = 0"), ["a + b", "kind"], ["kind"], SETTINGS)
    scored = gbt.predict(model, rows.filter("SK_ID_CURR % 2 = 1")).toPandas()
    positive, negative = (scored.PD[scored.TARGET == k].to_numpy() for k in (1, 0))
    assert (positive[:, None] > negative[None, :]).mean() > 0.8
    assert abs(scored.PD.mean() - scored.TARGET.mean()) < 0.03


def test_stops_without_gain_on_held_back_rows(spark, rows):
    codes = gbt.with_codes(rows, gbt.learn_bins(rows, ["a + b", "kind"], ["kind"], 63))
    long = SETTINGS.with_(n_trees=400, patience=10)
    forest = gbt.fit_codes(codes, [0, 1], long, held_back=F.col("SK_ID_CURR") % 4 == 0)
    assert 1 <= forest.n_trees < 390


def test_one_class_only(rows):
    model = gbt.fit(rows.filter("TARGET = 0"), ["a + b"], [], SETTINGS.with_(n_trees=2))
    assert gbt.predict(model, rows).agg(F.max("PD")).first()[0] < 0.001


def test_a_sample_takes_few_rows_from_each_task(spark, monkeypatch):
    monkeypatch.setattr(binning, "SAMPLE_ROWS", 100)
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "IF(id % 7 = 0, NULL, id * 0.5D) AS half")
    assert binning.lowest_hashed(rows).count() == 100
    sample = binning.sampled_rows(rows)
    expected = rows.orderBy(F.xxhash64("id", "half")).limit(100).toPandas()
    assert sample["id"].tolist() == expected["id"].tolist()
    assert len(binning.sampled_rows(rows.limit(30))) == 30
    assert len(binning.sampled_rows(rows.limit(0))) == 0
