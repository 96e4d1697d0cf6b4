"""Null-aware scalar column expressions.

All of them stay inside Spark's code generation. Division never yields an infinity: a zero
or missing divisor gives NULL, which the downstream learner accepts as a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Column by exact name; names may hold spaces or '+'."""
    return F.col(f"`{name}`")


def _c(x) -> Column:
    return col(x) if isinstance(x, str) else x


def safe_ratio(a, b) -> Column:
    """a / b as double; NULL when either side is NULL or b is 0."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def smoothed_ratio(a, b) -> Column:
    """a / (b + 1), the offset-denominator ratio; NULL when b + 1 is 0."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double") + F.lit(1.0))


def difference(a, b) -> Column:
    return _c(a) - _c(b)


def clip_lower(x, bound=0) -> Column:
    """Raise values below ``bound`` to it; NULL stays NULL (unlike greatest())."""
    c = _c(x)
    return F.when(c < bound, F.lit(bound).cast("double") if isinstance(bound, float) else F.lit(bound)).otherwise(c)


def sentinel_to_null(x, sentinel) -> Column:
    return F.nullif(_c(x), F.lit(sentinel))


def age_in_years(days) -> Column:
    """|floor(floor(days / 30) / 12)|: 360-day years, with floor toward minus infinity."""
    d = _c(days)
    return F.abs(F.floor(F.floor(d / F.lit(30)) / F.lit(12)))


def stand_in_score(ext2="EXT_SOURCE_2", ext3="EXT_SOURCE_3") -> Column:
    """Fixed default score (1 - EXT_SOURCE_2)(1 - EXT_SOURCE_3), a missing source as 0.5.

    Used to validate the evaluation jobs independently of any fitted model.
    """
    def neutral(c):
        c = _c(c)
        return F.coalesce(F.when(~F.isnan(c), c), F.lit(0.5))

    return (F.lit(1.0) - neutral(ext2)) * (F.lit(1.0) - neutral(ext3))
