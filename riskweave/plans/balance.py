"""Monthly bureau-balance (delinquency) features per credit and per applicant.

Balance rows are first collapsed to distinct ``(credit, month, status)`` with a row count,
so exact repeats cost nothing downstream and a credit with a huge run of copied rows never
lands whole in one task. "Latest N months" is the first N rows newest first, repeats
counted: each distinct month takes ``min(count, N - rows before it)`` of the N slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import col, safe_ratio

# Statuses with indicator features (status 2 has none but counts in every share).
INDICATOR_STATUSES = ("0", "1", "3", "4", "5", "C", "X")
RECENT_MONTHS = (1, 3, 6)

# Per-credit value names, with the source's spellings (DELIQENCY for the worst status).
CREDIT_VALUES = tuple(f"STATUS_{s}_{fn}" for s in INDICATOR_STATUSES for fn in ("MEAN", "SUM")) + (
    "MONTHS_FROM_DELIQUENCY",
    "MONTHS_FROM_DPD90",
    "WORST_DELIQENCY_STATUS",
    "AVG_DELIQUENCY_STATUS",
    "WORST_DELIQENCY_STATUS_1m",
    "AVG_DELIQUENCY_STATUS_1m",
    "WORST_DELIQENCY_STATUS_3m",
    "AVG_DELIQUENCY_STATUS_3m",
    "WORST_DELIQENCY_STATUS_6m",
    "AVG_DELIQUENCY_STATUS_6m",
)
# Rolled-up names keep the source spelling, '+' included.
ROLLUP_VALUE_NAMES = {v: ("MONTHS_FROM_DPD90+" if v == "MONTHS_FROM_DPD90" else v) for v in CREDIT_VALUES}
BALANCE_FEATURES = tuple(
    f"BKI_BB_{ROLLUP_VALUE_NAMES[v]}_{fn}" for v in CREDIT_VALUES for fn in ("MIN", "MAX", "MEAN")
)


def severity(status):
    """X = -1, C = 0, '0'..'5' as numbers; any other status NULL."""
    s = F.col(status) if isinstance(status, str) else status
    digits = F.when(s.isin("0", "1", "2", "3", "4", "5"), s.cast("int"))
    return F.when(s == "X", F.lit(-1)).when(s == "C", F.lit(0)).otherwise(digits)


def credit_balance_values(balance: DataFrame) -> DataFrame:
    """The 24 per-credit delinquency values, one row per credit with balance rows."""
    grouped = balance.groupBy("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS").agg(F.count(F.lit(1)).alias("_n"))
    newer = (
        Window.partitionBy("SK_ID_BUREAU")
        .orderBy(F.col("MONTHS_BALANCE").desc(), F.col("STATUS").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = grouped.select(
        "*",
        severity("STATUS").alias("_sev"),
        F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_before"),
    )
    n, sev = F.col("_n"), F.col("_sev")
    total = F.sum(n)
    aggs = []
    for s in INDICATOR_STATUSES:
        hits = F.sum(F.when(F.col("STATUS") == s, n).otherwise(F.lit(0)))
        aggs += [safe_ratio(hits, total).alias(f"STATUS_{s}_MEAN"), hits.cast("double").alias(f"STATUS_{s}_SUM")]
    aggs += [
        F.min(F.when(sev >= 1, F.col("MONTHS_BALANCE"))).cast("double").alias("MONTHS_FROM_DELIQUENCY"),
        F.min(F.when(sev >= 3, F.col("MONTHS_BALANCE"))).cast("double").alias("MONTHS_FROM_DPD90"),
        F.max(sev).cast("double").alias("WORST_DELIQENCY_STATUS"),
        safe_ratio(F.sum(n * sev), F.sum(F.when(sev.isNotNull(), n))).alias("AVG_DELIQUENCY_STATUS"),
    ]
    for m in RECENT_MONTHS:
        w = F.greatest(F.lit(0), F.least(n, F.lit(m) - F.col("_before")))
        aggs += [
            F.max(F.when(w > 0, sev)).cast("double").alias(f"WORST_DELIQENCY_STATUS_{m}m"),
            safe_ratio(F.sum(w * sev), F.sum(F.when(sev.isNotNull(), w))).alias(f"AVG_DELIQUENCY_STATUS_{m}m"),
        ]
    return rows.groupBy("SK_ID_BUREAU").agg(*aggs).select("SK_ID_BUREAU", *CREDIT_VALUES)


def balance_credit_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """One row per bureau credit with its applicant and 24 values (NULL without balance rows)."""
    return bureau.select("SK_ID_BUREAU", "SK_ID_CURR").join(
        credit_balance_values(balance), "SK_ID_BUREAU", "left"
    ).select("SK_ID_BUREAU", "SK_ID_CURR", *CREDIT_VALUES)


def bureau_balance_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """72 features per applicant with bureau rows: min, max and mean over its credits."""
    per_credit = balance_credit_features(bureau, balance)
    aggs = []
    for v in CREDIT_VALUES:
        out = ROLLUP_VALUE_NAMES[v]
        aggs += [
            F.min(col(v)).alias(f"BKI_BB_{out}_MIN"),
            F.max(col(v)).alias(f"BKI_BB_{out}_MAX"),
            F.avg(col(v)).alias(f"BKI_BB_{out}_MEAN"),
        ]
    return per_credit.groupBy("SK_ID_CURR").agg(*aggs).select("SK_ID_CURR", *[col(c) for c in BALANCE_FEATURES])
