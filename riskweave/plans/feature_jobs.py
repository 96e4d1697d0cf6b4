"""Feature-engineering jobs over a folder of credit sources.

Each job takes ``(spark, source_dir)`` and returns a DataFrame; the heavy ones also write
their durable outputs under the session's shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.columns import col
from riskweave.operators.reshape import to_long, to_long_typed
from riskweave.plans import application as app_plan
from riskweave.plans import balance as balance_plan
from riskweave.plans import bureau as bureau_plan
from riskweave.plans import cleaning
from riskweave.plans import installments as inst_plan
from riskweave.plans import previous as prev_plan
from riskweave.plans.feature_table import (
    ID_COLUMNS,
    attach_sample as attach_sample_rows,
    feature_names,
    read_feature_tables,
    write_feature_tables,
)
from riskweave.session import output_root, run_key
from riskweave.sources.reader import key_is_null, load_sources, read_raw, read_source, source_path
from riskweave.sources.schemas import SOURCE_TABLES


def _apps(src):
    return cleaning.applications(src.application_train, src.application_test)


def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every source against its schema, quarantine keyless rows, write typed copies.

    The kept copy and the quarantine table are the two partitions of one folder, by a rejected flag.
    Each is written by its own pass: one pass for both would sort all rows by the flag. The pass for
    the quarantine skips the parts of a Parquet file whose statistics show no null key.
    """
    out = f"{output_root(spark)}/ingest/{run_key(source_dir)}"
    rows = []
    for name in SOURCE_TABLES:
        raw = read_raw(spark, source_path(spark, source_dir, name), name)
        target = f"{out}/{name}"
        for flag, chosen in (("true", key_is_null(name)), ("false", ~key_is_null(name))):
            raw.filter(chosen).write.mode("overwrite").parquet(f"{target}/_rejected={flag}")
        rejected, kept = (spark.read.parquet(f"{target}/_rejected={flag}").count() for flag in ("true", "false"))
        rows.append((name, rejected + kept, rejected, kept))
    return spark.createDataFrame(rows, "table string, rows_read bigint, rows_rejected bigint, rows_kept bigint")


def clean_application(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return cleaning.clean_application(_apps(src))


def clean_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_previous(load_sources(spark, source_dir).previous_application)


def clean_bureau(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_bureau(load_sources(spark, source_dir).bureau)


def attach_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training applications with their tag; every other column comes back as it is, NaN too."""
    applications = read_source(spark, source_dir, "application_train", keep_nan=True)
    return attach_sample_rows(applications, load_sources(spark, source_dir).train_markup)


def application_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    apps = cleaning.clean_application(_apps(src))
    feats = app_plan.application_features(apps, app_plan.active_debt(src.bureau))
    return feats.select("SK_ID_CURR", *app_plan.APPLICATION_FEATURES)


def previous_row_features(spark: SparkSession, source_dir: str) -> DataFrame:
    prev = cleaning.clean_previous(load_sources(spark, source_dir).previous_application)
    return prev_plan.previous_row_features(prev).select(
        "SK_ID_PREV", "SK_ID_CURR", "NAME_CONTRACT_STATUS", "AMT_CREDIT_to_AMT_APPLICATION",
        "AMT_CREDIT_diff_AMT_GOODS_PRICE", "DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1",
    )


def previous_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    block = prev_plan.previous_features(cleaning.clean_previous(src.previous_application))
    return _apps(src).select("SK_ID_CURR").join(block, "SK_ID_CURR", "left")


def cross_source_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    block = prev_plan.previous_features(cleaning.clean_previous(src.previous_application))
    apps = _apps(src).select("SK_ID_CURR", "AMT_ANNUITY", "AMT_CREDIT").join(block, "SK_ID_CURR", "left")
    ratios = app_plan.cross_source_columns()
    return apps.select("SK_ID_CURR", *[ratios[n].alias(n) for n, _, _ in app_plan.CROSS_SOURCE_FEATURES])


def _long_block(src, block: DataFrame, names) -> DataFrame:
    wide = _apps(src).select("SK_ID_CURR").join(block, "SK_ID_CURR", "left")
    return to_long(wide, ["SK_ID_CURR"], list(names))


def bureau_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return _long_block(src, bureau_plan.bureau_features(src.bureau), bureau_plan.BUREAU_FEATURES)


def credit_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    bureau = load_sources(spark, source_dir).bureau
    return bureau_plan.credit_recency(bureau).select(
        "SK_ID_BUREAU", "SK_ID_CURR", "DAYS_CREDIT", "CREDIT_AGE", "ROW_NUM"
    )


def bureau_status_true_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return bureau_plan.bureau_status_true_shares(load_sources(spark, source_dir).bureau)


def active_debt_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debt-to-income, repaid share of active credit and mean size of the two latest credits."""
    src = load_sources(spark, source_dir)
    block = bureau_plan.bureau_features(src.bureau, with_active_debt=True).select(
        "SK_ID_CURR", "BKI_REPAYMENT", "BKI_LAST2_AMT_CREDIT_SUM_MEAN", "ACTIVE_DEBT"
    )
    apps = cleaning.clean_application(_apps(src)).select("SK_ID_CURR", "AMT_CREDIT", "AMT_INCOME_TOTAL")
    joined = apps.join(block, "SK_ID_CURR", "left")
    dti = app_plan.application_feature_columns("ACTIVE_DEBT")["DTI"]
    return joined.select("SK_ID_CURR", dti.alias("DTI"), "BKI_REPAYMENT", "BKI_LAST2_AMT_CREDIT_SUM_MEAN")


def balance_credit_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return balance_plan.balance_credit_features(src.bureau, src.bureau_balance)


def bureau_balance_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    block = balance_plan.bureau_balance_features(src.bureau, src.bureau_balance)
    return _long_block(src, block, balance_plan.BALANCE_FEATURES)


def payment_row_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return inst_plan.payment_row_features(load_sources(spark, source_dir).installments_payments)


def loan_payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    values = inst_plan.payment_values(load_sources(spark, source_dir).installments_payments)
    return inst_plan.loan_payment_rollup(values)


def installment_features(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    block = inst_plan.installment_features(src.installments_payments)
    return _long_block(src, block, inst_plan.INSTALLMENT_FEATURES)


def feature_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """(Re)write the wide train and test feature tables; return their long form."""
    out = write_feature_tables(spark, source_dir)
    src = load_sources(spark, source_dir)
    names = feature_names(src)
    train, test = read_feature_tables(spark, out)
    test = test.select(
        "SK_ID_CURR", F.lit(None).cast("bigint").alias("TARGET"), F.lit(None).cast("string").alias("SAMPLE"),
        *[col(c) for c in names],
    )
    both = train.unionByName(test)
    return to_long_typed(both, list(ID_COLUMNS), names)

