"""The design matrix: the short list of model features over the training feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from riskweave.plans.feature_table import feature_columns_stage

# The 64 features of the default model, in the order the model stores them.
SHORT_LIST = (
    "EXT_SOURCE_2", "EXT_SOURCE_3", "EXT_SOURCE_1", "AMT_CREDIT_diff_AMT_GOODS_PRICE", "CRED_TERM",
    "CODE_GENDER", "DAYS_BIRTH", "PREV_APP_DAYS_LAST_DUE_1ST_VERSION_MAX_APPROVED", "ORGANIZATION_TYPE",
    "DAYS_EMPLOYED", "BKI_REPAYMENT", "OWN_CAR_AGE", "INST_LAST6_DPD_MEAN", "AMT_GOODS_PRICE",
    "INST_GLOB_DAYS_INSTALMENT_MIN_MIN", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "PREV_APP_DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1_MEAN_APPROVED", "BKI_CRED_Closed_PCT",
    "PREV_APP_AMT_CREDIT_to_AMT_APPLICATION_MIN_APPROVED", "DAYS_ID_PUBLISH", "INST_GLOB_DPD_MAX_MEAN",
    "AMT_ANNUITY", "AMT_ANNUITY_to_PREV_APP_AMT_ANNUITY_MAX_APPROVED", "FLAG_DOCUMENT_3",
    "PREV_APP_DAYS_TERMINATION_MAX_APPROVED", "BKI_GLOB_DAYS_CREDIT_MAX", "INST_GLOB_OVR_PAYMENT_MEAN_MEAN",
    "INST_LAST4_PAYMENT_DELTA_DAYS_MEAN", "PREV_APP_AMT_CREDIT_MIN_APPROVED", "PREV_APP_DAYS_DECISION_MEAN_REFUSED",
    "BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MAX", "INST_LAST2_AMT_INSTALMENT_MAX",
    "AMT_ANNUITY_to_PREV_APP_AMT_ANNUITY_MEAN_APPROVED", "BKI_LAST2_AMT_CREDIT_SUM_DEBT_STD", "OCCUPATION_TYPE",
    "INST_LAST6_DAYS_ENTRY_PAYMENT_MIN", "INST_LAST2_AMT_PAYMENT_MEAN", "BKI_ACTIVE_DAYS_CREDIT_MAX",
    "PREV_APP_DAYS_LAST_DUE_1ST_VERSION_MEAN_APPROVED", "REGION_RATING_CLIENT_W_CITY", "BKI_CRED_Active",
    "BKI_LAST2_AMT_CREDIT_SUM_DEBT_MEAN", "DEF_30_CNT_SOCIAL_CIRCLE", "BKI_LAST2_AMT_CREDIT_SUM_MIN",
    "BKI_ACTIVE_AMT_CREDIT_SUM_STD", "INST_GLOB_PAYMENT_DELTA_DAYS_STD_MIN", "REGION_POPULATION_RELATIVE",
    "INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MAX", "BKI_ACTIVE_AMT_CREDIT_SUM_MAX", "PREV_APP_CNT_PAYMENT_MAX_REFUSED",
    "DTI", "INST_LAST4_DAYS_ENTRY_PAYMENT_MIN", "PREV_APP_AMT_CREDIT_STD_REFUSED", "BKI_GLOB_AMT_CREDIT_SUM_MEAN",
    "INST_LAST6_AMT_PAYMENT_MEAN", "INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MEAN", "INST_LAST2_DAYS_ENTRY_PAYMENT_MAX",
    "INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MAX", "PREV_APP_AMT_CREDIT_to_AMT_APPLICATION_MEAN_APPROVED",
    "BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MEAN", "INST_LAST2_PAYMENT_DELTA_DAYS_MEAN", "AMT_ANNUITY_to_AMT_INCOME_TOTAL",
    "BKI_LAST6_DAYS_CREDIT_MEAN",
)


def categorical_features(df: DataFrame, features) -> list[str]:
    return [f for f in features if isinstance(df.schema[f].dataType, StringType)]


def design_matrix(spark: SparkSession, source_dir: str, features=SHORT_LIST) -> DataFrame:
    """Training applications: SK_ID_CURR, TARGET, SAMPLE and the model features."""
    train, _ = feature_columns_stage(spark, source_dir, features)
    return train


def test_matrix(spark: SparkSession, source_dir: str, features=SHORT_LIST) -> DataFrame:
    _, test = feature_columns_stage(spark, source_dir, features)
    return test
