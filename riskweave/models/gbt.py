"""The default-model learner: gradient-boosted trees on binned features.

Settings are those of the tuned model: 250 trees, learning rate 0.05, at most 27 leaves, half the
features per tree, and a minimum leaf size of 1857 rows on the full data set. Missing values need
no filling: each split learns their side.
"""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.models.binning import Bins, as_matrix, learn_bins, with_codes
from riskweave.models.boosting import grow, tasks_of_fit
from riskweave.models.trees import Forest, forest_of, probabilities

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Training rows of the data set the leaf size was tuned on (80% of 307,511 applications).
REFERENCE_TRAIN_ROWS = 246_009
#: Large fits that share the tasks of one stage; each keeps its own gradients there.
FITS_AT_ONCE = 6


@dataclass(frozen=True)
class Settings:
    n_trees: int = 250
    learning_rate: float = 0.05
    leaves: int = 27
    max_depth: int = 8
    min_leaf: int = 1857
    scale_min_leaf: bool = True
    feature_fraction: float = 0.5
    subsample: float = 1.0
    max_bins: int = 63
    balance_classes: bool = False
    l1: float = 0.0
    l2: float = 0.0
    #: Stop after so many trees without a higher ROC-AUC on the rows held back; 0 for never.
    patience: int = 0
    seed: int = 42

    def with_(self, **kw) -> "Settings":
        return replace(self, **kw)


DEFAULT = Settings()
SELECTION = Settings(n_trees=487, leaves=20, min_leaf=1653, feature_fraction=1.0, max_bins=31)
TUNED = Settings(n_trees=540)


@dataclass
class Model:
    bins: Bins
    forest: Forest


def leaf_size(settings: Settings, n_rows: int) -> int:
    if not settings.scale_min_leaf:
        return settings.min_leaf
    scaled = round(settings.min_leaf * n_rows / REFERENCE_TRAIN_ROWS)
    return max(1, min(settings.min_leaf, scaled))


def fit_codes(rows: DataFrame, columns: list[int], settings: Settings, label: str = "TARGET", held_back=None) -> Forest:
    """Fit on the ``columns`` of the codes in ``x``.

    ``held_back`` marks rows that decide when to stop and aren't learned from.
    """
    return _fit_together(rows, columns, [(settings, F.lit(True) if held_back is None else ~held_back)], label)[0]


def fit_each(rows: DataFrame, columns: list[int], fits: dict, label: str = "TARGET") -> dict:
    """Fit several models on the same ``columns``; ``fits`` has each one's settings and the condition of its rows.

    Fits that need one task each run side by side. Larger ones share the tasks of one stage, a few at a time.
    """
    keys, spark = list(fits), rows.sparkSession
    if tasks_of_fit(spark, rows.count(), len(columns)) == 1:
        with ThreadPoolExecutor(max_workers=spark.sparkContext.defaultParallelism) as pool:
            return dict(zip(keys, pool.map(lambda key: fit_codes(rows.filter(fits[key][1]), columns, fits[key][0], label), keys)))
    forests = []
    for start in range(0, len(keys), FITS_AT_ONCE):
        forests += _fit_together(rows, columns, [fits[key] for key in keys[start : start + FITS_AT_ONCE]], label)
    return dict(zip(keys, forests))


def _fit_together(rows: DataFrame, columns: list[int], fits: list[tuple], label: str) -> list[Forest]:
    positive = F.col(label) == 1
    counts = rows.agg(*[count for _, fitted in fits for count in (F.count_if(fitted & positive), F.count_if(fitted))]).first()
    weights, limits = [], []
    for (settings, fitted), n_positive, n in zip(fits, counts[::2], counts[1::2]):
        ratio = (n - n_positive) / n_positive if settings.balance_classes and n_positive else 1.0
        weights.append(F.when(~fitted, 0.0).when(positive, float(ratio)).otherwise(1.0))
        limits.append((settings, leaf_size(settings, n)))
    weighed = rows.select("x", F.col(label).cast("double").alias("y"), F.array(*weights).alias("w"))
    tasks = tasks_of_fit(rows.sparkSession, sum(counts[1::2]), len(columns))
    return [forest_of(nodes) for nodes in grow(weighed, tasks, columns, limits)]


def fit(train: DataFrame, features, categorical, settings: Settings = DEFAULT, label: str = "TARGET") -> Model:
    bins = learn_bins(train, list(features), list(categorical), settings.max_bins)
    return Model(bins, fit_codes(with_codes(train, bins), list(range(len(bins.features))), settings, label))


def predict(model: Model, df: DataFrame, keep=("SK_ID_CURR", "TARGET", "SAMPLE"), out: str = "PD") -> DataFrame:
    """Rows of ``df`` with the model's probability of the positive class."""
    @F.pandas_udf("double")
    def score(values: pd.DataFrame) -> pd.Series:
        return pd.Series(probabilities(model.forest, model.bins.codes(values)))

    if "TARGET" not in df.columns:
        df = df.withColumn("TARGET", F.lit(None).cast("bigint"))
    return df.select(*[c for c in keep if c in df.columns], score(model.bins.inputs()).alias(out))


def score_codes(rows: DataFrame, forests: dict, chosen, out: str = "score") -> DataFrame:
    """Add the probability that one of several models gives to the codes in ``x``; ``chosen`` is its key."""
    @F.pandas_udf("double")
    def score(codes: pd.Series, keys: pd.Series) -> pd.Series:
        result = pd.Series(0.0, index=codes.index)
        for key, part in codes.groupby(keys):
            result.loc[part.index] = probabilities(forests[key], as_matrix(part))
        return result

    return rows.withColumn(out, score("x", chosen))
