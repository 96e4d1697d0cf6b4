"""TreeSHAP on boosted trees: additive, and equal to Shapley values by their definition."""

import itertools
import math

import numpy as np
import pytest

from riskweave.models import gbt
from riskweave.models.binning import as_matrix, with_codes
from riskweave.models.trees import forest_of, nodes_of, round_margins, shap_tables, shap_values


@pytest.fixture(scope="module")
def tiny_model(spark):
    # Rows made up for the test: three features, one with gaps, and a label that depends on two.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        x = rng.normal(size=3).tolist()
        y = int(x[0] + 0.5 * x[1] + rng.normal(scale=0.5) > 0)
        rows.append((y, None if i % 9 == 0 else x[0], x[1], x[2]))
    df = spark.createDataFrame(rows, "TARGET int, a double, b double, c double")
    model = gbt.fit(df, ["a", "b", "c"], [], gbt.Settings(n_trees=4, leaves=6, min_leaf=5, scale_min_leaf=False, feature_fraction=1.0))
    return model.forest, as_matrix(with_codes(df, model.bins).toPandas()["x"])


def _cover_value(forest, t, x, subset):
    """E[tree_t(x) | x_S] following the training cover for features outside S."""
    def walk(i):
        if forest.left[t, i] < 0:
            return forest.value[t, i]
        f = forest.feature[t, i]
        lc, rc = forest.left[t, i], forest.right[t, i]
        if f in subset:
            return walk(lc if (forest.missing_left[t, i] if x[f] == 0 else x[f] <= forest.threshold[t, i]) else rc)
        c = forest.count[t, i]
        return (forest.count[t, lc] * walk(lc) + forest.count[t, rc] * walk(rc)) / c
    return walk(0)


def test_tables_hold_the_whole_model(tiny_model):
    forest, x = tiny_model
    back = forest_of(nodes_of(forest))
    assert np.array_equal(round_margins(back, x), round_margins(forest, x))


def test_shap_additive_and_exact(tiny_model):
    forest, x = tiny_model
    x = x[:20]
    leaves, base = shap_tables(forest)
    phi = shap_values(leaves, x, 3)
    margins = round_margins(forest, x)[:, -1]
    assert np.allclose(base + phi.sum(axis=1), margins, atol=1e-9)
    players = [0, 1, 2]
    for r in range(5):
        for j in players:
            others = [k for k in players if k != j]
            total = 0.0
            for size in range(len(others) + 1):
                w = math.factorial(size) * math.factorial(len(players) - size - 1) / math.factorial(len(players))
                for s in itertools.combinations(others, size):
                    with_j = sum(_cover_value(forest, t, x[r], set(s) | {j}) for t in range(forest.n_trees))
                    without = sum(_cover_value(forest, t, x[r], set(s)) for t in range(forest.n_trees))
                    total += w * (with_j - without)
            assert phi[r, j] == pytest.approx(total, abs=1e-9)
