"""ROC-AUC from blocks of scores: exact with ties, whatever the ranges, and one row per block."""

import numpy as np
import pytest

from riskweave.models import curves, gbt
from riskweave.operators import score_blocks
from riskweave.operators.score_blocks import BLOCK_SCHEMA, auc_of_blocks, blocks_of, range_edges


def brute_force(scores, positive):
    high, low = scores[positive][:, None], scores[~positive][None, :]
    return float(((high > low) + 0.5 * (high == low)).mean())


@pytest.mark.parametrize("scores_per_range", [10_000, 90])
def test_auc_is_exact(spark, monkeypatch, scores_per_range):
    monkeypatch.setattr(score_blocks, "SCORES_PER_RANGE", scores_per_range)
    rng = np.random.default_rng(1)
    scores, positive = rng.normal(size=(1000, 2)), rng.random(1000) < 0.2
    scores[:, 1] = scores[:, 1].round()
    edges = range_edges(scores[:100], 1000)
    found = []
    for start in range(0, 1000, 300):
        part = slice(start, start + 300)
        found += [(i, *block) for i in range(2) for block in blocks_of(scores[part, i], positive[part], edges[:, i])]
    found += [(2, *block) for block in blocks_of(scores[:, 0], np.zeros(1000, bool), edges[:, 0])]
    aucs = {r.scoring: r.roc_auc for r in auc_of_blocks(spark.createDataFrame(found, f"scoring int, {BLOCK_SCHEMA}"), ["scoring"]).collect()}
    assert aucs[0] == pytest.approx(brute_force(scores[:, 0], positive), abs=1e-12)
    assert aucs[1] == pytest.approx(brute_force(scores[:, 1], positive), abs=1e-12)
    assert aucs[2] is None


def test_learning_curve_moves_blocks_not_scores(spark, monkeypatch):
    # Made-up applicants: the label follows ``a``.
    rng = np.random.default_rng(2)
    a = rng.normal(size=2000)
    rows = spark.createDataFrame([(i, int(v + e > 1), float(v), "train" if i % 4 else "valid") for i, (v, e) in enumerate(zip(a, rng.normal(size=2000)))], "SK_ID_CURR long, TARGET long, a double, split string")
    model = gbt.fit(rows, ["a"], [], gbt.Settings(n_trees=5, leaves=6, min_leaf=20, scale_min_leaf=False))
    moved = []
    monkeypatch.setattr(curves, "auc_of_blocks", lambda blocks, groups: moved.append(blocks.count()) or auc_of_blocks(blocks, groups))
    table = curves.learning_curve_table(model, rows).toPandas().set_index(["round", "split"])["auc"]
    assert len(table) == 10 and moved[0] <= 5 * 2 * rows.rdd.getNumPartitions()
    last = gbt.predict(model, rows.filter("split = 'valid'")).toPandas()
    assert table[5, "valid"] == pytest.approx(brute_force(last.PD.to_numpy().round(12), last.TARGET.to_numpy() == 1), abs=1e-9)
