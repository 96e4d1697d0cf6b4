"""Skew-safe "newest first" numbering of event rows within a key.

Numbering every row with a window partitioned by the key sends all rows of one key to one
task, so a single bulk account that owns a large share of the rows stalls the job. Here the
rows are first collapsed to distinct ``(key, order value)`` pairs with their counts (a
partial aggregate, combined map-side), the running count of newer rows is taken over that
small table, and the result is joined back on ``(key, order value)``, which spreads one
key's rows over as many tasks as it has distinct order values.

Methods:
  rank         1 + number of rows with a strictly newer order value; ties share the rank
               and leave gaps; a NULL order value gets no rank (NULL)
  row_number   rank plus the position within the tie group by ``tiebreak`` ascending;
               NULL order values are numbered after all others

Where only the newest few rows of each key matter, ``newest`` needs none of this: Spark drops
the older rows of every key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recency_number(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    method: str = "row_number",
    tiebreak: Sequence[str] = (),
    out: str = "ROW_NUM",
) -> DataFrame:
    if method not in ("rank", "row_number"):
        raise ValueError(f"unknown method {method!r}")
    keys = list(keys)
    counts = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_n"))
    newer = (
        Window.partitionBy(*keys)
        .orderBy(F.col(order).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        *keys, F.col(order).alias("_order"), F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_before")
    )
    cond = [df[k] == offsets[k] for k in keys] + [df[order].eqNullSafe(offsets["_order"])]
    joined = df.join(offsets, cond, "inner").drop(*[offsets[k] for k in keys]).drop("_order")
    if method == "rank":
        number = F.when(F.col(order).isNotNull(), F.col("_before") + 1)
    else:
        within = Window.partitionBy(*keys, order).orderBy(*[F.col(t).asc_nulls_last() for t in tiebreak])
        number = F.col("_before") + F.row_number().over(within)
    return joined.withColumn(out, number.cast("int")).drop("_before")


def newest(df: DataFrame, keys: Sequence[str], order: str, n: int, tiebreak: Sequence[str] | None = None, out: str = "ROW_NUM") -> DataFrame:
    """The rows numbered 1 to ``n`` within their key, newest first, with that number.

    Without ``tiebreak`` the number is the rank: ties share it, all of them stay, and rows with a
    NULL order value have none. With ``tiebreak`` the rows are numbered one by one.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tiebreak or ()])
    if tiebreak is None:
        df, number = df.filter(F.col(order).isNotNull()), F.rank()
    else:
        number = F.row_number()
    return df.withColumn(out, number.over(newest_first)).filter(F.col(out) <= n)
