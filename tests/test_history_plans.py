"""The payment and bureau blocks read their tables at most twice and shuffle few times."""

import re

import pytest

from riskweave.operators.recency import newest
from riskweave.plans.bureau import bureau_features
from riskweave.plans.installments import installment_features, loan_payment_rollup, payment_values
from riskweave.sources.reader import load_sources


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "block, table, shuffles", [(installment_features, "installments_payments", 5), (bureau_features, "bureau", 2)],
)
def test_scans_and_shuffles(spark, sf0001, block, table, shuffles):
    plan = physical_plan(block(getattr(load_sources(spark, sf0001), table)))
    assert len(re.findall("FileScan parquet", plan)) <= 2
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= shuffles
    assert "WindowGroupLimit" in plan


def test_payments_of_a_loan_are_shuffled_once(spark, sf0001):
    plan = physical_plan(loan_payment_rollup(payment_values(load_sources(spark, sf0001).installments_payments)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_newest(spark):
    rows = spark.createDataFrame([(1, 5, 1), (1, 5, 2), (1, 4, 3), (1, None, 4), (2, None, 5)], "k int, day int, id int")
    assert {(r.id, r.ROW_NUM) for r in newest(rows, ["k"], "day", 2).collect()} == {(1, 1), (2, 1)}
    assert {(r.id, r.ROW_NUM) for r in newest(rows, ["k"], "day", 3).collect()} == {(1, 1), (2, 1), (3, 3)}
    assert {(r.id, r.ROW_NUM) for r in newest(rows, ["k"], "day", 2, ["id"]).collect()} == {(1, 1), (2, 2), (5, 1)}
