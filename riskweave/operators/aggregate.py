"""Spec-driven grouped aggregation.

A spec is an ordered list of ``(column, [functions])``. Each pair becomes one aggregate
expression named ``{prefix}{column}_{FUNCTION}{suffix}``. A segment is a predicate: the
aggregate then only sees the rows where it holds, so several segments share one
``groupBy`` (one shuffle) instead of one filtered grouping and join each.

Semantics of the functions, all skipping NULLs:
  min, max, mean     NULL without values
  std                sample standard deviation, NULL below two values
  sum                0 when the group (or segment) has rows but every value is NULL,
                     NULL when the segment has no rows
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.columns import col

Spec = Sequence[tuple[str, Sequence[str]]]

_FUNCTIONS = {
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "std": F.stddev_samp,
}


def spec_names(spec: Spec, prefix: str = "", suffix: str = "") -> list[str]:
    return [f"{prefix}{c}_{fn.upper()}{suffix}" for c, fns in spec for fn in fns]


def aggregate_expr(fn: str, value: Column, where: Column | None = None) -> Column:
    """One aggregate of ``value`` restricted to rows where ``where`` holds."""
    v = value if where is None else F.when(where, value)
    if fn == "sum":
        total = F.coalesce(F.sum(v), F.lit(0))
        if where is None:
            return total
        return F.when(F.count_if(where) > 0, total)
    if fn == "count":
        return F.count(v)
    return _FUNCTIONS[fn](v)


def spec_columns(
    spec: Spec,
    prefix: str = "",
    suffix: str = "",
    where: Column | None = None,
    cast: str | None = "double",
) -> list[Column]:
    """Aggregate expressions for ``spec`` over the rows selected by ``where``."""
    out = []
    for c, fns in spec:
        for fn in fns:
            e = aggregate_expr(fn, col(c), where)
            if cast:
                e = e.cast(cast)
            out.append(e.alias(f"{prefix}{c}_{fn.upper()}{suffix}"))
    return out
