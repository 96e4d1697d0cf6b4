"""Turn feature values into small codes: 0 for missing, then the value's bin.

Numbers are cut at quantiles. Texts are numbered by how frequent they are, and rare or unknown ones
share the last code. Both are learned from a bounded sample of rows, chosen by a hash.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import col

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 10_000


@dataclass
class Bins:
    """Per feature, upper edges of its bins (numbers) or its values (texts), in the order of codes."""

    features: list[str]
    edges: list[np.ndarray | list[str]]

    def codes(self, rows: pd.DataFrame) -> np.ndarray:
        """(rows, features) codes; the columns of ``rows`` are in the order of the features."""
        out = np.zeros((len(rows), len(self.features)), dtype=np.uint8)
        for i, edges in enumerate(self.edges):
            values = rows.iloc[:, i]
            if isinstance(edges, list):
                number = {value: k + 1 for k, value in enumerate(edges)}
                known = values.map(number).fillna(len(edges) + 1)
                out[:, i] = np.where(values.isna(), 0, known)
            else:
                numbers = values.to_numpy(dtype=float, na_value=np.nan)
                out[:, i] = np.where(np.isnan(numbers), 0, np.searchsorted(edges, numbers) + 1)
        return out

    def inputs(self) -> Column:
        return F.struct(*[col(f) for f in self.features])


def lowest_hashed(rows: DataFrame) -> DataFrame:
    """The ``SAMPLE_ROWS`` rows with the lowest ``_hash``, and those with the same hash as the last of them."""
    hashed = rows.withColumn("_hash", F.xxhash64(*[col(c) for c in rows.columns]))
    highest = hashed.select("_hash").orderBy("_hash").limit(SAMPLE_ROWS).agg(F.max("_hash")).first()[0]
    return hashed.filter(F.col("_hash") <= highest)


def sampled_rows(rows: DataFrame) -> pd.DataFrame:
    """At most ``SAMPLE_ROWS`` rows, chosen by a hash.

    Only these rows are sent to the driver, not as many from every task.
    """
    return lowest_hashed(rows).orderBy("_hash").limit(SAMPLE_ROWS).drop("_hash").toPandas()


def learn_bins(rows: DataFrame, features: list[str], categorical: list[str], max_bins: int) -> Bins:
    """Bins from at most ``SAMPLE_ROWS`` rows, at most ``max_bins`` (up to 254) per feature."""
    sample = sampled_rows(rows.select(*[col(f) for f in features]))
    edges: list[np.ndarray | list[str]] = []
    for i, feature in enumerate(features):
        values = sample.iloc[:, i].dropna()
        if feature in categorical:
            counts = values.value_counts()
            edges.append(sorted(counts.index, key=lambda value: (-counts[value], value))[: max_bins - 1])
        else:
            numbers = values.to_numpy(dtype=float)
            cuts = np.quantile(numbers, np.arange(1, max_bins) / max_bins, method="lower") if len(numbers) else numbers
            edges.append(np.unique(cuts))
    return Bins(features, edges)


def with_codes(rows: DataFrame, bins: Bins, name: str = "x") -> DataFrame:
    """Add the codes of a row's features, as bytes."""
    @F.pandas_udf("binary")
    def encode(values: pd.DataFrame) -> pd.Series:
        codes = bins.codes(values)
        return pd.Series([row.tobytes() for row in codes], dtype=object)

    return rows.withColumn(name, encode(bins.inputs()))


def as_matrix(codes: pd.Series) -> np.ndarray:
    """Rows of bytes as one matrix of codes."""
    return np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(len(codes), -1) if len(codes) else np.zeros((0, 1), np.uint8)


def sampled_codes(coded: DataFrame, name: str = "x") -> np.ndarray:
    """The codes of at most ``SAMPLE_ROWS`` rows, chosen by a hash of the codes."""
    return as_matrix(sampled_rows(coded.select(name))[name])
