"""Seeded stratified fold assignment, independent of row order and partitioning.

Within each class the rows are ordered by a seeded 64-bit hash of their id (ties by id) and
dealt round-robin into k folds, so fold sizes within a class differ by at most one. The
global order comes from the bucketed prefix sums of ``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ranking import hash_bucket, prefix_sums


def stratified_folds(df: DataFrame, id_col: str, label_col: str, k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col))).withColumn("_one", F.lit(1))
    keyed = keyed.withColumn("_b", hash_bucket(F.col("_h")))
    ranked = prefix_sums(keyed, [label_col], "_b", ["_h", id_col], ["_one"])
    return ranked.withColumn(out, F.pmod(F.col("_one_before"), F.lit(k)).cast("int")).drop("_h", "_one", "_b", "_one_before")
