"""Consecutive numbers for the rows of a table in a given order, without a one-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.tables import stored

#: ``monotonically_increasing_id`` holds the partition above this many bits of row position.
POSITION_BITS = 33


def numbered(rows: DataFrame, order: Sequence[str], within: Sequence[str] = (), name: str = "number") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... in the ``order`` of columns, nulls first, anew for each ``within``.

    ``within`` must be the first columns of ``order``. Ranges of the order are sorted in
    parallel; each row adds its place in its range to the number of rows in earlier ranges. Rows
    that are equal in ``order`` get their numbers in any order, but may be split over ranges.
    """
    keyed = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranges = keyed.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    placed = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_at", POSITION_BITS))
    # One row per range and value of ``within`` in it.
    parts = placed.groupBy(*within, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *[F.col(c).alias(f"_w{i}") for i, c in enumerate(within)], F.col("_range").alias("_r"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_w{i}"))
    return placed.join(starts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))


def first_of_each(rows: DataFrame, key: str, order: Sequence[Column | str], n: int, name: str, spread: int = 64) -> DataFrame:
    """The first ``n`` rows of each ``key`` in the given order, with their ``name``: 1, 2, ...

    A key may hold most rows. So each key's rows are first cut to ``n`` in ``spread`` groups, by a hash.
    """
    part = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)))
    for window in (Window.partitionBy(key, "_part"), Window.partitionBy(key)):
        part = part.withColumn(name, F.row_number().over(window.orderBy(*order))).filter(F.col(name) <= n)
    return part.drop("_part")
