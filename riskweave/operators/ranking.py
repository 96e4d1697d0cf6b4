"""Global running sums and ranks without a single-task window.

A window ordered over a whole table runs in one task. Instead each row carries a bucket
number that is monotone in the sort order (a range of scores, or the high bits of a hash):
the rows are summed per bucket, the small table of bucket totals is turned into offsets,
and each bucket computes its own running sum, in parallel, on top of its offset.

The offsets table has one row per (partition value, bucket); it is broadcast, so the
partition columns must be of low cardinality (a sample tag, a split name, a class label).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def prefix_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``{v}_before``: sum of ``v`` over rows strictly earlier in the global order."""
    part = list(partition_cols)
    totals = df.groupBy(*part, bucket_col).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    earlier_buckets = Window.partitionBy(*part).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, bucket_col, *[F.coalesce(F.sum(f"_t_{v}").over(earlier_buckets), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    joined = df.join(F.broadcast(offsets), [*part, bucket_col], "inner")
    earlier_rows = Window.partitionBy(*part, bucket_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(earlier_rows), F.lit(0))).alias(f"{v}_before") for v in value_cols],
    )


def hash_bucket(key: Column, bits: int = 10) -> Column:
    """High bits of a 64-bit hash: a bucket number monotone in the hash value."""
    return F.shiftright(key, 64 - bits)


def score_buckets(df: DataFrame, partition_cols: Sequence[str], score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``: the score's range bucket from approximate quantiles per partition.

    Equal scores always share a bucket, so ties are never split across buckets.
    """
    part = list(partition_cols)
    qs = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*part).agg(F.percentile_approx(score, qs, 10 * buckets).alias("_edges"))
    if part:
        joined = df.join(F.broadcast(edges), part, "inner")
    else:
        # One partition value: the edges are a bounded list of numbers, passed as a literal.
        row = edges.first()
        joined = df.withColumn("_edges", F.lit(list(row["_edges"] or [])).cast("array<double>"))
    bucket = F.size(F.filter(F.col("_edges"), lambda e: e < F.col(score)))
    return joined.withColumn("_bucket", bucket).drop("_edges")
