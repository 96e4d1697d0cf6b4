-- Per earlier loan: 24 payment aggregates.
WITH ip AS (
  SELECT * REPLACE (
    CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
    CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
  ) FROM installments_payments WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL
),
tot AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, count(AMT_INSTALMENT) AS cnt, coalesce(sum(AMT_PAYMENT), 0) AS paid
  FROM ip GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER
),
pr AS (
  SELECT ip.SK_ID_PREV, ip.SK_ID_CURR, ip.NUM_INSTALMENT_VERSION, ip.NUM_INSTALMENT_NUMBER,
    ip.DAYS_INSTALMENT, ip.DAYS_ENTRY_PAYMENT, ip.AMT_INSTALMENT, ip.AMT_PAYMENT,
    CAST(CASE WHEN t.cnt > 1 THEN 1 ELSE 0 END AS INTEGER) AS PARTIAL_PAYMENT,
    ip.AMT_INSTALMENT - t.paid AS PAYMENT_DIFF,
    ip.DAYS_INSTALMENT - ip.DAYS_ENTRY_PAYMENT AS PAYMENT_DELTA_DAYS,
    CAST(CASE WHEN ip.DAYS_INSTALMENT - ip.DAYS_ENTRY_PAYMENT < 0 THEN ip.DAYS_ENTRY_PAYMENT - ip.DAYS_INSTALMENT ELSE 0 END AS BIGINT) AS DPD,
    CAST(CASE WHEN ip.DAYS_INSTALMENT - ip.DAYS_ENTRY_PAYMENT < 0 THEN 1 ELSE 0 END AS INTEGER) AS OVR_PAYMENT,
    CAST(CASE WHEN ip.DAYS_INSTALMENT IS NOT NULL
         THEN rank() OVER (PARTITION BY ip.SK_ID_CURR ORDER BY ip.DAYS_INSTALMENT DESC NULLS LAST) END AS INTEGER) AS ROW_NUM
  FROM ip JOIN tot t ON ip.SK_ID_CURR = t.SK_ID_CURR AND ip.SK_ID_PREV = t.SK_ID_PREV
                    AND ip.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM t.NUM_INSTALMENT_NUMBER
),
loans AS (
  SELECT SK_ID_PREV,
    CAST(max("NUM_INSTALMENT_NUMBER") AS DOUBLE) AS "NUM_INSTALMENT_NUMBER_MAX",
    CAST(avg("NUM_INSTALMENT_NUMBER") AS DOUBLE) AS "NUM_INSTALMENT_NUMBER_MEAN",
    CAST(min("DAYS_INSTALMENT") AS DOUBLE) AS "DAYS_INSTALMENT_MIN",
    CAST(max("DAYS_INSTALMENT") AS DOUBLE) AS "DAYS_INSTALMENT_MAX",
    CAST(avg("DAYS_INSTALMENT") AS DOUBLE) AS "DAYS_INSTALMENT_MEAN",
    CAST(min("DAYS_ENTRY_PAYMENT") AS DOUBLE) AS "DAYS_ENTRY_PAYMENT_MIN",
    CAST(max("DAYS_ENTRY_PAYMENT") AS DOUBLE) AS "DAYS_ENTRY_PAYMENT_MAX",
    CAST(avg("DAYS_ENTRY_PAYMENT") AS DOUBLE) AS "DAYS_ENTRY_PAYMENT_MEAN",
    CAST(max("AMT_INSTALMENT") AS DOUBLE) AS "AMT_INSTALMENT_MAX",
    CAST(avg("AMT_INSTALMENT") AS DOUBLE) AS "AMT_INSTALMENT_MEAN",
    CAST(max("AMT_PAYMENT") AS DOUBLE) AS "AMT_PAYMENT_MAX",
    CAST(avg("AMT_PAYMENT") AS DOUBLE) AS "AMT_PAYMENT_MEAN",
    CAST(max("PAYMENT_DIFF") AS DOUBLE) AS "PAYMENT_DIFF_MAX",
    CAST(avg("PAYMENT_DIFF") AS DOUBLE) AS "PAYMENT_DIFF_MEAN",
    CAST(stddev_samp("PAYMENT_DIFF") AS DOUBLE) AS "PAYMENT_DIFF_STD",
    CAST(max("PAYMENT_DELTA_DAYS") AS DOUBLE) AS "PAYMENT_DELTA_DAYS_MAX",
    CAST(avg("PAYMENT_DELTA_DAYS") AS DOUBLE) AS "PAYMENT_DELTA_DAYS_MEAN",
    CAST(stddev_samp("PAYMENT_DELTA_DAYS") AS DOUBLE) AS "PAYMENT_DELTA_DAYS_STD",
    CAST(max("DPD") AS DOUBLE) AS "DPD_MAX",
    CAST(avg("DPD") AS DOUBLE) AS "DPD_MEAN",
    CAST(coalesce(sum("OVR_PAYMENT"), 0) AS DOUBLE) AS "OVR_PAYMENT_SUM",
    CAST(avg("OVR_PAYMENT") AS DOUBLE) AS "OVR_PAYMENT_MEAN",
    CAST(coalesce(sum("PARTIAL_PAYMENT"), 0) AS DOUBLE) AS "PARTIAL_PAYMENT_SUM",
    CAST(avg("PARTIAL_PAYMENT") AS DOUBLE) AS "PARTIAL_PAYMENT_MEAN"
  FROM pr GROUP BY SK_ID_PREV
)
SELECT * FROM loans
