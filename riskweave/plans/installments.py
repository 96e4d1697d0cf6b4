"""Payment-behaviour features from instalment payments.

Physical plan of the feature block:

* the payments are shuffled once, on the loan, and a window over its instalments adds their totals to
  every row. A loan has few payments, however many its applicant has;
* per-loan aggregates need no further shuffle; then min/max/mean over the applicant's loans;
* latest-N aggregates: every task keeps only the newest due days of each applicant before the
  rows are shuffled to the applicant, so a bulk-servicing account that owns a large share of
  the table does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.columns import col
from riskweave.operators.aggregate import spec_columns, spec_names
from riskweave.operators.recency import newest, recency_number

INSTALMENT_KEYS = ("SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER")

PAYMENT_SPEC = (
    ("NUM_INSTALMENT_NUMBER", ("max", "mean")),
    ("DAYS_INSTALMENT", ("min", "max", "mean")),
    ("DAYS_ENTRY_PAYMENT", ("min", "max", "mean")),
    ("AMT_INSTALMENT", ("max", "mean")),
    ("AMT_PAYMENT", ("max", "mean")),
    ("PAYMENT_DIFF", ("max", "mean", "std")),
    ("PAYMENT_DELTA_DAYS", ("max", "mean", "std")),
    ("DPD", ("max", "mean")),
    ("OVR_PAYMENT", ("sum", "mean")),
    ("PARTIAL_PAYMENT", ("sum", "mean")),
)
LAST_N = (2, 4, 6)
LOAN_VALUES = tuple(spec_names(PAYMENT_SPEC))
GLOB_FEATURES = tuple(f"INST_GLOB_{v}_{fn}" for v in LOAN_VALUES for fn in ("MIN", "MAX", "MEAN"))
LAST_FEATURES = tuple(n for k in LAST_N for n in spec_names(PAYMENT_SPEC, f"INST_LAST{k}_"))
INSTALLMENT_FEATURES = GLOB_FEATURES + LAST_FEATURES

PAYMENT_ROW_COLUMNS = (
    "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER",
    "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
    "PARTIAL_PAYMENT", "PAYMENT_DIFF", "PAYMENT_DELTA_DAYS", "DPD", "OVR_PAYMENT", "ROW_NUM",
)


def payment_values(payments: DataFrame) -> DataFrame:
    """Every payment row (repeats kept) with its derived values.

    Rows of a loan without an instalment number count as one instalment.
    """
    instalment = Window.partitionBy(*INSTALMENT_KEYS)
    rows = payments.repartition("SK_ID_PREV").withColumns(
        {
            "_cnt": F.count("AMT_INSTALMENT").over(instalment),
            "_paid": F.coalesce(F.sum("AMT_PAYMENT").over(instalment), F.lit(0.0)),
        }
    )
    delta = F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT")
    late = F.coalesce(delta < 0, F.lit(False))
    return rows.withColumns(
        {
            "PARTIAL_PAYMENT": (F.col("_cnt") > 1).cast("int"),
            "PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("_paid"),
            "PAYMENT_DELTA_DAYS": delta,
            "DPD": F.when(late, -delta).otherwise(F.lit(0)).cast("bigint"),
            "OVR_PAYMENT": late.cast("int"),
        }
    ).drop("_cnt", "_paid")


def payment_row_features(payments: DataFrame) -> DataFrame:
    """The payment rows with their derived values and the rank of their due day, newest first."""
    ranked = recency_number(payment_values(payments), ["SK_ID_CURR"], "DAYS_INSTALMENT", method="rank")
    return ranked.select(*PAYMENT_ROW_COLUMNS)


def loan_payment_rollup(values: DataFrame) -> DataFrame:
    """Per earlier loan: the 24 payment aggregates over all of its rows."""
    return values.groupBy("SK_ID_PREV").agg(*spec_columns(PAYMENT_SPEC))


def installment_features(payments: DataFrame) -> DataFrame:
    """144 features per applicant with payment rows: ``SK_ID_CURR`` + INSTALLMENT_FEATURES."""
    values = payment_values(payments)
    # A loan has one applicant, but for errors in the data; then it counts for each of them.
    loans = values.groupBy("SK_ID_PREV").agg(F.collect_set("SK_ID_CURR").alias("_owners"), *spec_columns(PAYMENT_SPEC))
    loans = loans.withColumn("SK_ID_CURR", F.explode("_owners"))
    glob_aggs = []
    for v in LOAN_VALUES:
        glob_aggs += [
            F.min(col(v)).alias(f"INST_GLOB_{v}_MIN"),
            F.max(col(v)).alias(f"INST_GLOB_{v}_MAX"),
            F.avg(col(v)).alias(f"INST_GLOB_{v}_MEAN"),
        ]
    glob = loans.groupBy("SK_ID_CURR").agg(*glob_aggs)
    last_aggs = []
    for k in LAST_N:
        last_aggs += spec_columns(PAYMENT_SPEC, f"INST_LAST{k}_", where=F.col("ROW_NUM") <= k)
    last = newest(values, ["SK_ID_CURR"], "DAYS_INSTALMENT", max(LAST_N)).groupBy("SK_ID_CURR").agg(*last_aggs)
    return glob.join(last, "SK_ID_CURR", "left").select("SK_ID_CURR", *[col(c) for c in INSTALLMENT_FEATURES])
