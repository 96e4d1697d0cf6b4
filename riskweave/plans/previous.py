"""Features of earlier applications at the lender, aggregated per applicant.

Approved and refused applications are two segments of one grouping, so the block costs a
single shuffle of the (already partially aggregated) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import safe_ratio
from riskweave.operators.aggregate import spec_columns, spec_names

# Aggregates taken over both segments, then the ones taken over approved applications only.
BOTH_SEGMENTS = (
    ("AMT_ANNUITY", ("min", "max", "mean")),
    ("AMT_APPLICATION", ("min", "max", "mean")),
    ("AMT_CREDIT", ("min", "max", "mean", "std")),
    ("AMT_CREDIT_to_AMT_APPLICATION", ("min", "mean")),
    ("AMT_GOODS_PRICE", ("mean",)),
    ("AMT_CREDIT_diff_AMT_GOODS_PRICE", ("max", "mean")),
    ("DAYS_DECISION", ("min", "max", "mean")),
    ("CNT_PAYMENT", ("min", "max", "mean")),
)
APPROVED_ONLY = (
    ("DAYS_FIRST_DUE", ("max", "mean")),
    ("DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1", ("max", "mean")),
    ("DAYS_LAST_DUE_1ST_VERSION", ("max", "mean")),
    ("DAYS_TERMINATION", ("max", "mean")),
)
SEGMENTS = (("APPROVED", "Approved"), ("REFUSED", "Refused"))

PREVIOUS_FEATURES = tuple(
    spec_names(BOTH_SEGMENTS + APPROVED_ONLY, "PREV_APP_", "_APPROVED")
    + spec_names(BOTH_SEGMENTS, "PREV_APP_", "_REFUSED")
)


def previous_row_features(prev_clean: DataFrame) -> DataFrame:
    """Row-level ratio and differences of each (cleaned) earlier application."""
    return prev_clean.withColumns(
        {
            "AMT_CREDIT_to_AMT_APPLICATION": safe_ratio("AMT_CREDIT", "AMT_APPLICATION"),
            "AMT_CREDIT_diff_AMT_GOODS_PRICE": F.col("AMT_CREDIT") - F.col("AMT_GOODS_PRICE"),
            "DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1": F.col("DAYS_FIRST_DUE") - F.col("DAYS_LAST_DUE_1ST_VERSION"),
        }
    )


def previous_features(prev_clean: DataFrame) -> DataFrame:
    """Fifty features per applicant with earlier applications: ``SK_ID_CURR`` + PREVIOUS_FEATURES."""
    rows = previous_row_features(prev_clean)
    status = F.col("NAME_CONTRACT_STATUS")
    approved = status == "Approved"
    refused = status == "Refused"
    aggs = spec_columns(BOTH_SEGMENTS + APPROVED_ONLY, "PREV_APP_", "_APPROVED", where=approved)
    aggs += spec_columns(BOTH_SEGMENTS, "PREV_APP_", "_REFUSED", where=refused)
    return rows.groupBy("SK_ID_CURR").agg(*aggs).select("SK_ID_CURR", *PREVIOUS_FEATURES)
