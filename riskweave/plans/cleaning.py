"""Value rules applied to the raw sources before any feature is built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.columns import clip_lower, sentinel_to_null

# "Not yet" sentinel of day offsets, and the columns of earlier applications that use it.
DAYS_SENTINEL = 365243
PREVIOUS_DUE_COLUMNS = (
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
)


def _recode(column: str, old: str, new: str):
    c = F.col(column)
    return F.when(c == old, F.lit(new)).otherwise(c)


def clean_application(df: DataFrame) -> DataFrame:
    """Fold rare categories, null the employer placeholder and two day sentinels.

    Exact, case-sensitive whole-value matches only.
    """
    return df.withColumns(
        {
            "CODE_GENDER": _recode("CODE_GENDER", "XNA", "M"),
            "ORGANIZATION_TYPE": sentinel_to_null("ORGANIZATION_TYPE", "XNA"),
            "NAME_INCOME_TYPE": _recode("NAME_INCOME_TYPE", "Maternity leave", "Working"),
            "NAME_FAMILY_STATUS": _recode("NAME_FAMILY_STATUS", "Unknown", "Married"),
            "DAYS_EMPLOYED": sentinel_to_null("DAYS_EMPLOYED", DAYS_SENTINEL),
            "DAYS_LAST_PHONE_CHANGE": sentinel_to_null("DAYS_LAST_PHONE_CHANGE", 0),
        }
    )


def clean_previous(df: DataFrame) -> DataFrame:
    """Null the 365243 sentinel in the five due-date columns of earlier applications."""
    return df.withColumns({c: sentinel_to_null(c, DAYS_SENTINEL) for c in PREVIOUS_DUE_COLUMNS})


def clean_bureau(df: DataFrame) -> DataFrame:
    """Raise negative outstanding debt to 0; missing debt stays missing."""
    return df.withColumn("AMT_CREDIT_SUM_DEBT", clip_lower("AMT_CREDIT_SUM_DEBT", 0.0))


def applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and test applications in one frame (test rows have TARGET NULL)."""
    return train.unionByName(test, allowMissingColumns=True).select(*train.columns)
