-- Every payment row with partial-payment flag, unpaid remainder, lateness and due-day rank.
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
)
SELECT * FROM pr
