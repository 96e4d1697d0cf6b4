"""Affordability features of the current application and its cross-source ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import clip_lower, safe_ratio, smoothed_ratio

APPLICATION_FEATURES = (
    "AMT_ANNUITY_to_AMT_INCOME_TOTAL",
    "AMT_CREDIT_to_AMT_INCOME_TOTAL",
    "CRED_TERM",
    "AMT_CREDIT_diff_AMT_GOODS_PRICE",
    "DAYS_EMPLOYED_to_DAYS_BIRTH",
    "AMT_INCOME_TOTAL_to_CNT_FAM_MEMBERS",
    "DTI",
)

CROSS_SOURCE_FEATURES = (
    ("AMT_ANNUITY_to_PREV_APP_AMT_ANNUITY_MAX_APPROVED", "AMT_ANNUITY", "PREV_APP_AMT_ANNUITY_MAX_APPROVED"),
    ("AMT_ANNUITY_to_PREV_APP_AMT_ANNUITY_MEAN_APPROVED", "AMT_ANNUITY", "PREV_APP_AMT_ANNUITY_MEAN_APPROVED"),
    ("AMT_CREDIT_to_PREV_APP_AMT_CREDIT_MAX_APPROVED", "AMT_CREDIT", "PREV_APP_AMT_CREDIT_MAX_APPROVED"),
    ("AMT_CREDIT_to_PREV_APP_AMT_CREDIT_MEAN_APPROVED", "AMT_CREDIT", "PREV_APP_AMT_CREDIT_MEAN_APPROVED"),
)


def active_debt(bureau_raw: DataFrame) -> DataFrame:
    """Per applicant: sum of the raw, unclipped debt over Active bureau credits."""
    return (
        bureau_raw.filter(F.col("CREDIT_ACTIVE") == "Active")
        .groupBy("SK_ID_CURR")
        .agg(F.sum("AMT_CREDIT_SUM_DEBT").alias("ACTIVE_DEBT"))
    )


def application_feature_columns(active_debt_col="ACTIVE_DEBT"):
    """The seven features as expressions over a cleaned application joined to its debt."""
    debt = F.coalesce(clip_lower(F.col(active_debt_col), 0.0), F.lit(0.0))
    return {
        "AMT_ANNUITY_to_AMT_INCOME_TOTAL": smoothed_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        "AMT_CREDIT_to_AMT_INCOME_TOTAL": smoothed_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "CRED_TERM": smoothed_ratio("AMT_CREDIT", "AMT_ANNUITY"),
        "AMT_CREDIT_diff_AMT_GOODS_PRICE": (F.col("AMT_CREDIT") - F.col("AMT_GOODS_PRICE")).cast("double"),
        "DAYS_EMPLOYED_to_DAYS_BIRTH": smoothed_ratio("DAYS_EMPLOYED", "DAYS_BIRTH"),
        "AMT_INCOME_TOTAL_to_CNT_FAM_MEMBERS": safe_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
        "DTI": safe_ratio(debt + F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")),
    }


def application_features(apps_clean: DataFrame, debt: DataFrame) -> DataFrame:
    """Cleaned applications with the seven affordability features appended.

    ``debt`` holds ``(SK_ID_CURR, ACTIVE_DEBT)``, one row per applicant with Active credits.
    """
    joined = apps_clean.join(debt, "SK_ID_CURR", "left")
    return joined.withColumns(application_feature_columns()).drop("ACTIVE_DEBT")


def cross_source_columns():
    return {name: safe_ratio(num, den) for name, num, den in CROSS_SOURCE_FEATURES}
