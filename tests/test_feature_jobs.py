"""Feature jobs against their DuckDB reference statements, on regular and odd data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from riskweave.plans import feature_jobs as jobs
from riskweave.session import output_root, run_key
from riskweave.sources.schemas import SCHEMAS

KEYS = {
    "ingest_sources": ["table"],
    "clean_application": ["SK_ID_CURR"],
    "clean_previous": ["SK_ID_PREV"],
    "clean_bureau": ["SK_ID_BUREAU"],
    "attach_sample": ["SK_ID_CURR"],
    "application_features": ["SK_ID_CURR"],
    "previous_row_features": ["SK_ID_PREV"],
    "previous_features": ["SK_ID_CURR"],
    "cross_source_features": ["SK_ID_CURR"],
    "bureau_features": ["SK_ID_CURR", "FEATURE"],
    "credit_recency": ["SK_ID_BUREAU"],
    "bureau_status_true_shares": ["SK_ID_CURR"],
    "active_debt_slice": ["SK_ID_CURR"],
    "balance_credit_features": ["SK_ID_BUREAU"],
    "bureau_balance_features": ["SK_ID_CURR", "FEATURE"],
    "payment_row_features": [
        "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "NUM_INSTALMENT_VERSION", "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT",
    ],
    "loan_payment_rollup": ["SK_ID_PREV"],
    "installment_features": ["SK_ID_CURR", "FEATURE"],
}


def test_kept_and_rejected_rows_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    # Made-up sources of three rows each; the first has no keys.
    for name, schema in SCHEMAS.items():
        value = F.when(F.col("id") > 0, F.col("id"))
        spark.range(3).select(*[value.cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(f"{tmp_path}/{name}.parquet")
    # Spark sorts the rows of a task by the partition column before it writes them.
    sorted_writes, partition_by = [], DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *cols: sorted_writes.append(cols) or partition_by(self, *cols))
    counts = jobs.ingest_sources(spark, str(tmp_path)).collect()
    assert {tuple(row)[1:] for row in counts} == {(3, 1, 2)} and not sorted_writes
    stored = spark.read.parquet(f"{output_root(spark)}/ingest/{run_key(str(tmp_path))}/bureau")
    found = stored.select("SK_ID_BUREAU", F.col("_rejected").cast("string")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "false"), (2, "false"), (None, "true")]
