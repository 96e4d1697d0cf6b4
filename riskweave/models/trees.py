"""Fitted trees as arrays: margins per boosting round, split gains and TreeSHAP tables.

Their size is bounded by the model (trees x leaves), never by the data, so they are shipped to
tasks as a broadcast. Rows are matrices of feature codes (see ``binning``), margins are log-odds.

Attributions are path-dependent TreeSHAP values (Lundberg, Erion and Lee, 2018). For one
leaf, the game over the distinct features ``U`` on its path is
``v(S) = value * prod_{k in U} (o_k if k in S else z_k)``, with ``o_k`` whether the row
satisfies every split on ``k`` along the path and ``z_k`` the product of the training-cover
fractions of those splits. Its Shapley values depend on the row only through the bit
pattern ``o``, so a table over the ``2^|U|`` patterns is computed once per leaf and each row
looks its pattern up. Summing over leaves and trees gives exact values.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Forest:
    """Arrays of shape (trees, nodes); node 0 is the root. ``base`` is the margin before any tree."""

    feature: np.ndarray    # split feature index, -1 for a leaf
    threshold: np.ndarray  # codes up to it go left
    missing_left: np.ndarray
    left: np.ndarray       # child ids, -1 for a leaf
    right: np.ndarray
    value: np.ndarray      # margin that a row in the node gets from the tree
    count: np.ndarray      # training rows reaching the node
    gain: np.ndarray       # loss decrease of the split, -1 for a leaf
    base: float

    @property
    def n_trees(self) -> int:
        return len(self.feature)

    def first(self, n_trees: int) -> Forest:
        """The model cut after its first trees."""
        arrays = {k: v if k == "base" else v[:n_trees] for k, v in vars(self).items()}
        return Forest(**arrays)


NODE_COLUMNS = ("feature", "threshold", "missing_left", "left", "right", "value", "count", "gain")


def forest_of(nodes: pd.DataFrame) -> Forest:
    """Arrange a table with one row per node."""
    tree, node = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    arrays = {}
    for name in NODE_COLUMNS:
        values = nodes[name].to_numpy()
        arrays[name] = np.full((tree.max() + 1, node.max() + 1), -1 if name in ("feature", "left", "right") else 0, dtype=values.dtype)
        arrays[name][tree, node] = values
    return Forest(**arrays, base=float(nodes["base"].iloc[0]))


def nodes_of(forest: Forest) -> pd.DataFrame:
    """Undo ``forest_of``; nodes beyond a tree's own are left out."""
    used = np.zeros(forest.feature.shape, dtype=bool)
    used[:, 0] = True
    tree, node = np.nonzero(forest.left >= 0)
    used[tree, forest.left[tree, node]] = used[tree, forest.right[tree, node]] = True
    tree, node = np.nonzero(used)
    table = {"tree": tree.astype(np.int32), "node": node.astype(np.int32)}
    return pd.DataFrame({**table, **{name: getattr(forest, name)[tree, node] for name in NODE_COLUMNS}, "base": forest.base})


def leaf_values(forest: Forest, codes: np.ndarray, trees=None) -> np.ndarray:
    """(rows, trees) margin that each row gets from each tree, or from the given ``trees``."""
    trees = range(forest.n_trees) if trees is None else trees
    out = np.empty((len(codes), len(trees)))
    for start in range(0, len(codes), 8192):
        columns = np.ascontiguousarray(codes[start : start + 8192].T)
        # Less one, a missing value has the highest code.
        shifted = columns - np.uint8(1)
        for place, t in enumerate(trees):
            feature, threshold, missing_left, left, right = (
                getattr(forest, name)[t].tolist() for name in ("feature", "threshold", "missing_left", "left", "right")
            )
            values = forest.value[t].tolist()
            # Children have higher numbers than their parent.
            for node in range(len(feature) - 1, -1, -1):
                if left[node] >= 0:
                    f, limit = feature[node], threshold[node]
                    goes_left = columns[f] <= limit if missing_left[node] else shifted[f] <= limit - 1
                    values[node] = np.where(goes_left, values[left[node]], values[right[node]])
            out[start : start + 8192, place] = values[0]
    return out


def round_margins(forest: Forest, codes: np.ndarray) -> np.ndarray:
    """(rows, trees) log-odds margin of the model cut after its first 1, 2, ... trees."""
    return forest.base + np.cumsum(leaf_values(forest, codes), axis=1)


def probabilities(forest: Forest, codes: np.ndarray) -> np.ndarray:
    """Probability of the positive class per row; blocks of rows bound the memory."""
    blocks = [codes[i : i + 4096] for i in range(0, len(codes), 4096)]
    margins = np.concatenate([np.zeros(0), *[forest.base + leaf_values(forest, b).sum(axis=1) for b in blocks]])
    return 1.0 / (1.0 + np.exp(-margins))


def feature_gains(forest: Forest, n_features: int) -> np.ndarray:
    """Total split gain per feature."""
    out = np.zeros(n_features)
    inner = forest.left >= 0
    np.add.at(out, forest.feature[inner], forest.gain[inner])
    return out


# A leaf table is a plain tuple (so it broadcasts with ordinary pickling):
#   (features: distinct path features as column indices,
#    splits: [(position in features, feature index, threshold, missing goes left, goes_left)],
#    table: (2^u, u) Shapley values per pattern, times the leaf's value)


def _shapley_table(z: np.ndarray) -> np.ndarray:
    """(2^u, u): Shapley value of each feature of a unit-valued leaf game per pattern o.

    The product over the other features of ``z_k + o_k t`` has, at ``t^s``, the sum over all
    sets of ``s`` other features that are known.
    """
    u = len(z)
    patterns = ((np.arange(2**u)[:, None] >> np.arange(u)[None, :]) & 1).astype(float)
    shares = np.array([factorial(s) * factorial(u - s - 1) / factorial(u) for s in range(u)])
    out = np.zeros((2**u, u))
    for j in range(u):
        known = np.zeros((2**u, u))
        known[:, 0] = 1.0
        for k in range(u):
            if k != j:
                known[:, 1:] = known[:, 1:] * z[k] + known[:, :-1] * patterns[:, k : k + 1]
                known[:, 0] *= z[k]
        out[:, j] = (patterns[:, j] - z[j]) * (known @ shares)
    return out


def shap_tables(forest: Forest) -> tuple[list[tuple], float]:
    """Per-leaf pattern tables on the log-odds scale, and the base value (expected margin)."""
    leaves: list[tuple] = []
    base = forest.base
    for t in range(forest.n_trees):
        stack: list[tuple[int, list]] = [(0, [])]
        while stack:
            i, path = stack.pop()
            if forest.left[t, i] < 0:
                features = list(dict.fromkeys(step[0] for step in path))
                z = np.ones(len(features))
                for f, *_, share in path:
                    z[features.index(f)] *= share
                value = forest.value[t, i]
                base += value * float(np.prod(z))
                if features:
                    splits = [(features.index(f), f, threshold, missing, side) for f, threshold, missing, side, _ in path]
                    leaves.append((np.array(features), splits, _shapley_table(z) * value))
                continue
            split = (int(forest.feature[t, i]), int(forest.threshold[t, i]), bool(forest.missing_left[t, i]))
            for child, side in ((forest.left[t, i], True), (forest.right[t, i], False)):
                stack.append((child, [*path, (*split, side, forest.count[t, child] / forest.count[t, i])]))
    return leaves, base


def shap_values(leaves: list[tuple], codes: np.ndarray, n_features: int) -> np.ndarray:
    """(rows, features) attributions of each row's log-odds margin."""
    n = len(codes)
    phi = np.zeros((n, n_features))
    for features, splits, table in leaves:
        pattern = np.full(n, (1 << len(features)) - 1)
        for position, f, threshold, missing, side in splits:
            code = codes[:, f]
            goes_left = np.where(code == 0, missing, code <= threshold)
            pattern[goes_left != side] &= ~(1 << position)
        phi[:, features] += table[pattern]
    return phi
