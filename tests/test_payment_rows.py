"""Payment rows without an instalment number count like others."""

from riskweave.plans.installments import installment_features, loan_payment_rollup, payment_row_features, payment_values

SCHEMA = (
    "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION long, NUM_INSTALMENT_NUMBER long, "
    "DAYS_INSTALMENT long, DAYS_ENTRY_PAYMENT long, AMT_INSTALMENT double, AMT_PAYMENT double"
)


def test_missing_instalment_numbers(spark):
    rows = [(1, 7, 1, None, -10, -9, 100.0, 60.0), (1, 7, 1, None, -10, -10, 100.0, 40.0), (1, 7, 1, 1, -20, -20, 50.0, 50.0), (2, 7, 1, None, -5, None, 30.0, None)]
    payments = spark.createDataFrame(rows, SCHEMA)
    found = {(r.SK_ID_PREV, r.NUM_INSTALMENT_NUMBER, r.DAYS_ENTRY_PAYMENT): r for r in payment_row_features(payments).collect()}
    assert len(found) == 4
    assert [found[1, None, d].PARTIAL_PAYMENT for d in (-9, -10)] == [1, 1] and found[1, None, -9].PAYMENT_DIFF == 0
    assert found[2, None, None].PAYMENT_DIFF == 30 and found[2, None, None].PARTIAL_PAYMENT == 0
    loans = {r.SK_ID_PREV: r for r in loan_payment_rollup(payment_values(payments)).collect()}
    assert set(loans) == {1, 2} and loans[1].DAYS_INSTALMENT_MAX == -10 and loans[2].NUM_INSTALMENT_NUMBER_MAX is None
    (applicant,) = installment_features(payments).collect()
    assert applicant.INST_GLOB_DAYS_INSTALMENT_MAX_MAX == -5
