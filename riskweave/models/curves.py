"""Per-round learning curves, patience-based early stopping and validation curves."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.models.binning import as_matrix, sampled_codes, with_codes
from riskweave.models.gbt import Model
from riskweave.models.trees import round_margins
from riskweave.operators.score_blocks import BLOCK_SCHEMA, SCORES_PER_RANGE, auc_of_blocks, blocks_of, range_edges

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def learning_curve_table(model: Model, rows: DataFrame, split_col: str = "split") -> DataFrame:
    """ROC-AUC per (round, split) of the model cut after its first ``round`` trees."""
    known = rows.filter(F.col("TARGET").isNotNull())
    coded = with_codes(known, model.bins, "_x").select(split_col, (F.col("TARGET") == 1).alias("_positive"), "_x")
    forest, n_rows = model.forest, known.count()
    sample = sampled_codes(coded, "_x") if n_rows > SCORES_PER_RANGE else np.zeros((0, len(model.bins.features)), np.uint8)
    edges = range_edges(round_margins(forest, sample), n_rows)

    def per_batch(batches):
        for pdf in batches:
            for split, part in pdf.groupby(split_col):
                margins = np.ascontiguousarray(round_margins(forest, as_matrix(part["_x"])).T)
                positive = part["_positive"].to_numpy(dtype=bool)
                found = [(t + 1, split, *block) for t, scores in enumerate(margins) for block in blocks_of(scores, positive, edges[:, t])]
                yield pd.DataFrame(found, columns=["round", split_col, "range", "positive", "negative"])

    blocks = coded.mapInPandas(per_batch, f"round int, {split_col} string, {BLOCK_SCHEMA}")
    return auc_of_blocks(blocks, ["round", split_col]).withColumnRenamed("roc_auc", "auc")


def early_stopping_point(curve: DataFrame, patience: int = 30, round_col: str = "round", auc_col: str = "auc") -> DataFrame:
    """best_round, best_auc and stop_round of a per-round validation AUC series.

    b(r) is the first round reaching the highest AUC among rounds 1..r (only a strictly
    higher AUC counts as a gain); boosting stops at the first r with r - b(r) = patience,
    or at the last round. The series has one row per boosting round, so it is ordered in
    a single small window.
    """
    order = Window.orderBy(round_col)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    gains = curve.select(
        round_col, auc_col,
        F.coalesce(F.col(auc_col) > F.max(auc_col).over(before), F.lit(True)).alias("_gain"),
    )
    best = gains.withColumn("_b", F.max(F.when(F.col("_gain"), F.col(round_col))).over(upto))
    summary = best.agg(
        F.min(F.when(F.col(round_col) - F.col("_b") == patience, F.col(round_col))).alias("_stop"),
        F.max(round_col).alias("_last"),
    )
    stop = best.join(F.broadcast(summary), F.col(round_col) == F.coalesce(F.col("_stop"), F.col("_last")))
    at_best = best.select(F.col(round_col).alias("_br"), F.col(auc_col).alias("best_auc"))
    return stop.join(at_best, F.col("_b") == F.col("_br")).select(
        F.col("_b").cast("int").alias("best_round"), "best_auc", F.col(round_col).cast("int").alias("stop_round")
    )
