"""Credit-bureau features per applicant.

One grouping computes the segments of all and of active credits, the status counts and shares
and the repaid share of active credit. A second one covers the 2, 4 and 6 latest credits: every
task drops an applicant's older credits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import age_in_years, col, safe_ratio
from riskweave.operators.aggregate import spec_columns, spec_names
from riskweave.operators.recency import newest, recency_number
from riskweave.plans.cleaning import clean_bureau

BUREAU_SPEC = (
    ("DAYS_CREDIT", ("min", "max", "mean")),
    ("CREDIT_AGE", ("min", "max", "mean")),
    ("CREDIT_DAY_OVERDUE", ("max", "mean")),
    ("AMT_CREDIT_MAX_OVERDUE", ("max", "mean", "std")),
    ("CNT_CREDIT_PROLONG", ("sum",)),
    ("AMT_CREDIT_SUM", ("min", "max", "mean", "std")),
    ("AMT_CREDIT_SUM_DEBT", ("max", "mean", "std")),
)
# Credit statuses reported by the bureau, in sorted order (the order of the share chain).
CREDIT_STATUSES = ("Active", "Bad debt", "Closed", "Sold")
LAST_N = (2, 4, 6)

STATUS_COUNT_NAMES = tuple(f"BKI_CRED_{s}" for s in CREDIT_STATUSES)
STATUS_PCT_NAMES = tuple(f"BKI_CRED_{s}_PCT" for s in CREDIT_STATUSES)
SEGMENT_PREFIXES = ("GLOB", "ACTIVE") + tuple(f"LAST{n}" for n in LAST_N)
BUREAU_FEATURES = (
    STATUS_COUNT_NAMES
    + STATUS_PCT_NAMES
    + ("BKI_REPAYMENT",)
    + tuple(n for p in SEGMENT_PREFIXES for n in spec_names(BUREAU_SPEC, f"BKI_{p}_"))
)


def credit_recency(bureau: DataFrame) -> DataFrame:
    """Bureau rows with CREDIT_AGE and ROW_NUM (newest DAYS_CREDIT first, ties by id)."""
    return recency_number(
        bureau, ["SK_ID_CURR"], "DAYS_CREDIT", method="row_number", tiebreak=["SK_ID_BUREAU"]
    ).withColumn("CREDIT_AGE", age_in_years("DAYS_CREDIT"))


def bureau_features(bureau_raw: DataFrame, with_active_debt: bool = False) -> DataFrame:
    """104 features per applicant with bureau rows: ``SK_ID_CURR`` + BUREAU_FEATURES.

    ``with_active_debt`` adds ``ACTIVE_DEBT`` (raw debt summed over Active credits), so the
    debt-to-income feature can share this grouping instead of scanning the bureau again.
    """
    rows = clean_bureau(bureau_raw.withColumn("_RAW_DEBT", F.col("AMT_CREDIT_SUM_DEBT")))
    rows = rows.withColumn("CREDIT_AGE", age_in_years("DAYS_CREDIT"))
    status = F.col("CREDIT_ACTIVE")
    active = status == "Active"
    aggs = [F.count_if(status == s).cast("double").alias(f"BKI_CRED_{s}") for s in CREDIT_STATUSES]
    aggs.append(
        F.when(
            F.count_if(active) > 0,
            F.lit(1.0)
            - safe_ratio(
                F.coalesce(F.sum(F.when(active, F.col("AMT_CREDIT_SUM_DEBT"))), F.lit(0.0)),
                F.coalesce(F.sum(F.when(active, F.col("AMT_CREDIT_SUM"))), F.lit(0.0)),
            ),
        ).alias("BKI_REPAYMENT")
    )
    aggs += spec_columns(BUREAU_SPEC, "BKI_GLOB_")
    aggs += spec_columns(BUREAU_SPEC, "BKI_ACTIVE_", where=active)
    if with_active_debt:
        aggs.append(F.sum(F.when(active, F.col("_RAW_DEBT"))).alias("ACTIVE_DEBT"))
    last_aggs = []
    for n in LAST_N:
        last_aggs += spec_columns(BUREAU_SPEC, f"BKI_LAST{n}_", where=F.col("ROW_NUM") <= n)
    last = newest(rows, ["SK_ID_CURR"], "DAYS_CREDIT", max(LAST_N), tiebreak=["SK_ID_BUREAU"]).groupBy("SK_ID_CURR").agg(*last_aggs)
    grouped = rows.groupBy("SK_ID_CURR").agg(*aggs).join(last, "SK_ID_CURR", "left")
    # Each share's denominator is the status total plus the shares computed before it.
    total = sum((col(n) for n in STATUS_COUNT_NAMES), F.lit(0.0))
    shares = {}
    running = total
    for count_name, pct_name in zip(STATUS_COUNT_NAMES, STATUS_PCT_NAMES):
        shares[pct_name] = safe_ratio(col(count_name), running)
        running = running + F.coalesce(shares[pct_name], F.lit(0.0))
    out = grouped.select("*", *[e.alias(n) for n, e in shares.items()])
    extra = ["ACTIVE_DEBT"] if with_active_debt else []
    return out.select("SK_ID_CURR", *[col(n) for n in BUREAU_FEATURES], *extra)


def bureau_status_true_shares(bureau: DataFrame) -> DataFrame:
    """Plain share of each credit status among the applicant's bureau credits."""
    status = F.col("CREDIT_ACTIVE")
    counts = [F.count_if(status == s).alias(s) for s in CREDIT_STATUSES]
    g = bureau.groupBy("SK_ID_CURR").agg(*counts)
    n = sum((col(s) for s in CREDIT_STATUSES), F.lit(0))
    return g.select(
        "SK_ID_CURR",
        *[safe_ratio(col(s), n).alias(f"BKI_CRED_{s.replace(' ', '_')}_SHARE") for s in CREDIT_STATUSES],
    )
