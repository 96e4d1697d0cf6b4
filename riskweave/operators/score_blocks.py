"""Exact ROC-AUC of very many scorings of the same rows, such as one per boosting round.

One table row per score would be as many rows as the input times the scorings. Here a row is a sorted
block of scores, as bytes: those of one scoring, from one batch of rows, in one range of scores. Equal
scores share a range, so ranges are compared by their counts, and only scores within one by value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "range int, positive binary, negative binary"
#: Scores of one scoring that meet in one range, about.
SCORES_PER_RANGE = 250_000


def range_edges(sample: np.ndarray, n_rows: int) -> np.ndarray:
    """(edges, scorings): where to cut the scores of ``n_rows`` rows, given a (rows, scorings) sample of them."""
    ranges = -(-n_rows // SCORES_PER_RANGE) or 1
    if ranges == 1 or not len(sample):
        return np.empty((0, sample.shape[1]))
    return np.quantile(sample, np.arange(1, ranges) / ranges, axis=0, method="lower")


def blocks_of(scores: np.ndarray, positive: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """One scoring's scores as rows of ``BLOCK_SCHEMA``."""
    kinds = [np.sort(scores[kind]) for kind in (positive, ~positive)]
    parts = [np.split(kind, np.searchsorted(kind, edges)) for kind in kinds]
    for number, (high, low) in enumerate(zip(*parts)):
        if len(high) or len(low):
            yield number, high.tobytes(), low.tobytes()


def auc_of_blocks(blocks: DataFrame, groups: Sequence[str]) -> DataFrame:
    """ROC-AUC per group, NULL where one class is missing; ties count one half."""
    keys = [*groups, "range"]

    def compare(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        positive, negative = (np.frombuffer(b"".join(found[name])) for name in ("positive", "negative"))
        negative = np.sort(negative)
        below = np.searchsorted(negative, positive, "left").sum() + np.searchsorted(negative, positive, "right").sum()
        return pd.DataFrame([(*key, len(positive), len(negative), below / 2)])

    types = ", ".join(f"{name} {blocks.schema[name].dataType.simpleString()}" for name in keys)
    counts = blocks.groupBy(*keys).applyInPandas(compare, f"{types}, pos long, neg long, wins double")
    # One row per scoring and range.
    lower = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("wins") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0))
    totals = counts.withColumn("wins", wins).groupBy(*groups).agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "wins")])
    pairs = F.col("pos").cast("double") * F.col("neg")
    return totals.select(*groups, F.when(pairs > 0, F.col("wins") / pairs).alias("roc_auc"))
