-- 144 payment-behaviour features per application in long form.
WITH apps_raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
    CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
    CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
    CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE,
    CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION,
    CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1,
    CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2,
    CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3
  ) FROM (
    SELECT * FROM application_train WHERE SK_ID_CURR IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM application_test WHERE SK_ID_CURR IS NOT NULL
  )
),
ip AS (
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
),
pairs AS (SELECT DISTINCT SK_ID_CURR, SK_ID_PREV FROM pr),
g AS (SELECT p.SK_ID_CURR, CAST(min(l."NUM_INSTALMENT_NUMBER_MAX") AS DOUBLE) AS "INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MIN", CAST(max(l."NUM_INSTALMENT_NUMBER_MAX") AS DOUBLE) AS "INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MAX", CAST(avg(l."NUM_INSTALMENT_NUMBER_MAX") AS DOUBLE) AS "INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MEAN", CAST(min(l."NUM_INSTALMENT_NUMBER_MEAN") AS DOUBLE) AS "INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MIN", CAST(max(l."NUM_INSTALMENT_NUMBER_MEAN") AS DOUBLE) AS "INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MAX", CAST(avg(l."NUM_INSTALMENT_NUMBER_MEAN") AS DOUBLE) AS "INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MEAN", CAST(min(l."DAYS_INSTALMENT_MIN") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MIN_MIN", CAST(max(l."DAYS_INSTALMENT_MIN") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MIN_MAX", CAST(avg(l."DAYS_INSTALMENT_MIN") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MIN_MEAN", CAST(min(l."DAYS_INSTALMENT_MAX") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MAX_MIN", CAST(max(l."DAYS_INSTALMENT_MAX") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MAX_MAX", CAST(avg(l."DAYS_INSTALMENT_MAX") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MAX_MEAN", CAST(min(l."DAYS_INSTALMENT_MEAN") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MEAN_MIN", CAST(max(l."DAYS_INSTALMENT_MEAN") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MEAN_MAX", CAST(avg(l."DAYS_INSTALMENT_MEAN") AS DOUBLE) AS "INST_GLOB_DAYS_INSTALMENT_MEAN_MEAN", CAST(min(l."DAYS_ENTRY_PAYMENT_MIN") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MIN", CAST(max(l."DAYS_ENTRY_PAYMENT_MIN") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MAX", CAST(avg(l."DAYS_ENTRY_PAYMENT_MIN") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MEAN", CAST(min(l."DAYS_ENTRY_PAYMENT_MAX") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MIN", CAST(max(l."DAYS_ENTRY_PAYMENT_MAX") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MAX", CAST(avg(l."DAYS_ENTRY_PAYMENT_MAX") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MEAN", CAST(min(l."DAYS_ENTRY_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MIN", CAST(max(l."DAYS_ENTRY_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MAX", CAST(avg(l."DAYS_ENTRY_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MEAN", CAST(min(l."AMT_INSTALMENT_MAX") AS DOUBLE) AS "INST_GLOB_AMT_INSTALMENT_MAX_MIN", CAST(max(l."AMT_INSTALMENT_MAX") AS DOUBLE) AS "INST_GLOB_AMT_INSTALMENT_MAX_MAX", CAST(avg(l."AMT_INSTALMENT_MAX") AS DOUBLE) AS "INST_GLOB_AMT_INSTALMENT_MAX_MEAN", CAST(min(l."AMT_INSTALMENT_MEAN") AS DOUBLE) AS "INST_GLOB_AMT_INSTALMENT_MEAN_MIN", CAST(max(l."AMT_INSTALMENT_MEAN") AS DOUBLE) AS "INST_GLOB_AMT_INSTALMENT_MEAN_MAX", CAST(avg(l."AMT_INSTALMENT_MEAN") AS DOUBLE) AS "INST_GLOB_AMT_INSTALMENT_MEAN_MEAN", CAST(min(l."AMT_PAYMENT_MAX") AS DOUBLE) AS "INST_GLOB_AMT_PAYMENT_MAX_MIN", CAST(max(l."AMT_PAYMENT_MAX") AS DOUBLE) AS "INST_GLOB_AMT_PAYMENT_MAX_MAX", CAST(avg(l."AMT_PAYMENT_MAX") AS DOUBLE) AS "INST_GLOB_AMT_PAYMENT_MAX_MEAN", CAST(min(l."AMT_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_AMT_PAYMENT_MEAN_MIN", CAST(max(l."AMT_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_AMT_PAYMENT_MEAN_MAX", CAST(avg(l."AMT_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_AMT_PAYMENT_MEAN_MEAN", CAST(min(l."PAYMENT_DIFF_MAX") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_MAX_MIN", CAST(max(l."PAYMENT_DIFF_MAX") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_MAX_MAX", CAST(avg(l."PAYMENT_DIFF_MAX") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_MAX_MEAN", CAST(min(l."PAYMENT_DIFF_MEAN") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_MEAN_MIN", CAST(max(l."PAYMENT_DIFF_MEAN") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_MEAN_MAX", CAST(avg(l."PAYMENT_DIFF_MEAN") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_MEAN_MEAN", CAST(min(l."PAYMENT_DIFF_STD") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_STD_MIN", CAST(max(l."PAYMENT_DIFF_STD") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_STD_MAX", CAST(avg(l."PAYMENT_DIFF_STD") AS DOUBLE) AS "INST_GLOB_PAYMENT_DIFF_STD_MEAN", CAST(min(l."PAYMENT_DELTA_DAYS_MAX") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MIN", CAST(max(l."PAYMENT_DELTA_DAYS_MAX") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MAX", CAST(avg(l."PAYMENT_DELTA_DAYS_MAX") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MEAN", CAST(min(l."PAYMENT_DELTA_DAYS_MEAN") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MIN", CAST(max(l."PAYMENT_DELTA_DAYS_MEAN") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MAX", CAST(avg(l."PAYMENT_DELTA_DAYS_MEAN") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MEAN", CAST(min(l."PAYMENT_DELTA_DAYS_STD") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_STD_MIN", CAST(max(l."PAYMENT_DELTA_DAYS_STD") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_STD_MAX", CAST(avg(l."PAYMENT_DELTA_DAYS_STD") AS DOUBLE) AS "INST_GLOB_PAYMENT_DELTA_DAYS_STD_MEAN", CAST(min(l."DPD_MAX") AS DOUBLE) AS "INST_GLOB_DPD_MAX_MIN", CAST(max(l."DPD_MAX") AS DOUBLE) AS "INST_GLOB_DPD_MAX_MAX", CAST(avg(l."DPD_MAX") AS DOUBLE) AS "INST_GLOB_DPD_MAX_MEAN", CAST(min(l."DPD_MEAN") AS DOUBLE) AS "INST_GLOB_DPD_MEAN_MIN", CAST(max(l."DPD_MEAN") AS DOUBLE) AS "INST_GLOB_DPD_MEAN_MAX", CAST(avg(l."DPD_MEAN") AS DOUBLE) AS "INST_GLOB_DPD_MEAN_MEAN", CAST(min(l."OVR_PAYMENT_SUM") AS DOUBLE) AS "INST_GLOB_OVR_PAYMENT_SUM_MIN", CAST(max(l."OVR_PAYMENT_SUM") AS DOUBLE) AS "INST_GLOB_OVR_PAYMENT_SUM_MAX", CAST(avg(l."OVR_PAYMENT_SUM") AS DOUBLE) AS "INST_GLOB_OVR_PAYMENT_SUM_MEAN", CAST(min(l."OVR_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_OVR_PAYMENT_MEAN_MIN", CAST(max(l."OVR_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_OVR_PAYMENT_MEAN_MAX", CAST(avg(l."OVR_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_OVR_PAYMENT_MEAN_MEAN", CAST(min(l."PARTIAL_PAYMENT_SUM") AS DOUBLE) AS "INST_GLOB_PARTIAL_PAYMENT_SUM_MIN", CAST(max(l."PARTIAL_PAYMENT_SUM") AS DOUBLE) AS "INST_GLOB_PARTIAL_PAYMENT_SUM_MAX", CAST(avg(l."PARTIAL_PAYMENT_SUM") AS DOUBLE) AS "INST_GLOB_PARTIAL_PAYMENT_SUM_MEAN", CAST(min(l."PARTIAL_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_PARTIAL_PAYMENT_MEAN_MIN", CAST(max(l."PARTIAL_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_PARTIAL_PAYMENT_MEAN_MAX", CAST(avg(l."PARTIAL_PAYMENT_MEAN") AS DOUBLE) AS "INST_GLOB_PARTIAL_PAYMENT_MEAN_MEAN" FROM pairs p JOIN loans l USING (SK_ID_PREV) GROUP BY p.SK_ID_CURR),
lst AS (SELECT SK_ID_CURR, CAST(max("NUM_INSTALMENT_NUMBER") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_NUM_INSTALMENT_NUMBER_MAX", CAST(avg("NUM_INSTALMENT_NUMBER") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_NUM_INSTALMENT_NUMBER_MEAN", CAST(min("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DAYS_INSTALMENT_MIN", CAST(max("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DAYS_INSTALMENT_MAX", CAST(avg("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DAYS_INSTALMENT_MEAN", CAST(min("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DAYS_ENTRY_PAYMENT_MIN", CAST(max("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DAYS_ENTRY_PAYMENT_MAX", CAST(avg("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DAYS_ENTRY_PAYMENT_MEAN", CAST(max("AMT_INSTALMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_AMT_INSTALMENT_MAX", CAST(avg("AMT_INSTALMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_AMT_INSTALMENT_MEAN", CAST(max("AMT_PAYMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_AMT_PAYMENT_MAX", CAST(avg("AMT_PAYMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_AMT_PAYMENT_MEAN", CAST(max("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_PAYMENT_DIFF_MAX", CAST(avg("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_PAYMENT_DIFF_MEAN", CAST(stddev_samp("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_PAYMENT_DIFF_STD", CAST(max("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_PAYMENT_DELTA_DAYS_MAX", CAST(avg("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_PAYMENT_DELTA_DAYS_MEAN", CAST(stddev_samp("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_PAYMENT_DELTA_DAYS_STD", CAST(max("DPD") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DPD_MAX", CAST(avg("DPD") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_DPD_MEAN", CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 2) > 0 THEN coalesce(sum("OVR_PAYMENT") FILTER (WHERE ROW_NUM <= 2), 0) END AS DOUBLE) AS "INST_LAST2_OVR_PAYMENT_SUM", CAST(avg("OVR_PAYMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_OVR_PAYMENT_MEAN", CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 2) > 0 THEN coalesce(sum("PARTIAL_PAYMENT") FILTER (WHERE ROW_NUM <= 2), 0) END AS DOUBLE) AS "INST_LAST2_PARTIAL_PAYMENT_SUM", CAST(avg("PARTIAL_PAYMENT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "INST_LAST2_PARTIAL_PAYMENT_MEAN", CAST(max("NUM_INSTALMENT_NUMBER") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_NUM_INSTALMENT_NUMBER_MAX", CAST(avg("NUM_INSTALMENT_NUMBER") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_NUM_INSTALMENT_NUMBER_MEAN", CAST(min("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DAYS_INSTALMENT_MIN", CAST(max("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DAYS_INSTALMENT_MAX", CAST(avg("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DAYS_INSTALMENT_MEAN", CAST(min("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DAYS_ENTRY_PAYMENT_MIN", CAST(max("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DAYS_ENTRY_PAYMENT_MAX", CAST(avg("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DAYS_ENTRY_PAYMENT_MEAN", CAST(max("AMT_INSTALMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_AMT_INSTALMENT_MAX", CAST(avg("AMT_INSTALMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_AMT_INSTALMENT_MEAN", CAST(max("AMT_PAYMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_AMT_PAYMENT_MAX", CAST(avg("AMT_PAYMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_AMT_PAYMENT_MEAN", CAST(max("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_PAYMENT_DIFF_MAX", CAST(avg("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_PAYMENT_DIFF_MEAN", CAST(stddev_samp("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_PAYMENT_DIFF_STD", CAST(max("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_PAYMENT_DELTA_DAYS_MAX", CAST(avg("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_PAYMENT_DELTA_DAYS_MEAN", CAST(stddev_samp("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_PAYMENT_DELTA_DAYS_STD", CAST(max("DPD") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DPD_MAX", CAST(avg("DPD") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_DPD_MEAN", CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 4) > 0 THEN coalesce(sum("OVR_PAYMENT") FILTER (WHERE ROW_NUM <= 4), 0) END AS DOUBLE) AS "INST_LAST4_OVR_PAYMENT_SUM", CAST(avg("OVR_PAYMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_OVR_PAYMENT_MEAN", CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 4) > 0 THEN coalesce(sum("PARTIAL_PAYMENT") FILTER (WHERE ROW_NUM <= 4), 0) END AS DOUBLE) AS "INST_LAST4_PARTIAL_PAYMENT_SUM", CAST(avg("PARTIAL_PAYMENT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "INST_LAST4_PARTIAL_PAYMENT_MEAN", CAST(max("NUM_INSTALMENT_NUMBER") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_NUM_INSTALMENT_NUMBER_MAX", CAST(avg("NUM_INSTALMENT_NUMBER") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_NUM_INSTALMENT_NUMBER_MEAN", CAST(min("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DAYS_INSTALMENT_MIN", CAST(max("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DAYS_INSTALMENT_MAX", CAST(avg("DAYS_INSTALMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DAYS_INSTALMENT_MEAN", CAST(min("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DAYS_ENTRY_PAYMENT_MIN", CAST(max("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DAYS_ENTRY_PAYMENT_MAX", CAST(avg("DAYS_ENTRY_PAYMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DAYS_ENTRY_PAYMENT_MEAN", CAST(max("AMT_INSTALMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_AMT_INSTALMENT_MAX", CAST(avg("AMT_INSTALMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_AMT_INSTALMENT_MEAN", CAST(max("AMT_PAYMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_AMT_PAYMENT_MAX", CAST(avg("AMT_PAYMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_AMT_PAYMENT_MEAN", CAST(max("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_PAYMENT_DIFF_MAX", CAST(avg("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_PAYMENT_DIFF_MEAN", CAST(stddev_samp("PAYMENT_DIFF") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_PAYMENT_DIFF_STD", CAST(max("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_PAYMENT_DELTA_DAYS_MAX", CAST(avg("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_PAYMENT_DELTA_DAYS_MEAN", CAST(stddev_samp("PAYMENT_DELTA_DAYS") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_PAYMENT_DELTA_DAYS_STD", CAST(max("DPD") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DPD_MAX", CAST(avg("DPD") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_DPD_MEAN", CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 6) > 0 THEN coalesce(sum("OVR_PAYMENT") FILTER (WHERE ROW_NUM <= 6), 0) END AS DOUBLE) AS "INST_LAST6_OVR_PAYMENT_SUM", CAST(avg("OVR_PAYMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_OVR_PAYMENT_MEAN", CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 6) > 0 THEN coalesce(sum("PARTIAL_PAYMENT") FILTER (WHERE ROW_NUM <= 6), 0) END AS DOUBLE) AS "INST_LAST6_PARTIAL_PAYMENT_SUM", CAST(avg("PARTIAL_PAYMENT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "INST_LAST6_PARTIAL_PAYMENT_MEAN" FROM pr WHERE ROW_NUM <= 6 GROUP BY SK_ID_CURR),
w AS (SELECT a.SK_ID_CURR, g."INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MIN", g."INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MAX", g."INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MEAN", g."INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MIN", g."INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MAX", g."INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MEAN", g."INST_GLOB_DAYS_INSTALMENT_MIN_MIN", g."INST_GLOB_DAYS_INSTALMENT_MIN_MAX", g."INST_GLOB_DAYS_INSTALMENT_MIN_MEAN", g."INST_GLOB_DAYS_INSTALMENT_MAX_MIN", g."INST_GLOB_DAYS_INSTALMENT_MAX_MAX", g."INST_GLOB_DAYS_INSTALMENT_MAX_MEAN", g."INST_GLOB_DAYS_INSTALMENT_MEAN_MIN", g."INST_GLOB_DAYS_INSTALMENT_MEAN_MAX", g."INST_GLOB_DAYS_INSTALMENT_MEAN_MEAN", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MIN", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MAX", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MEAN", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MIN", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MAX", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MEAN", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MIN", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MAX", g."INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MEAN", g."INST_GLOB_AMT_INSTALMENT_MAX_MIN", g."INST_GLOB_AMT_INSTALMENT_MAX_MAX", g."INST_GLOB_AMT_INSTALMENT_MAX_MEAN", g."INST_GLOB_AMT_INSTALMENT_MEAN_MIN", g."INST_GLOB_AMT_INSTALMENT_MEAN_MAX", g."INST_GLOB_AMT_INSTALMENT_MEAN_MEAN", g."INST_GLOB_AMT_PAYMENT_MAX_MIN", g."INST_GLOB_AMT_PAYMENT_MAX_MAX", g."INST_GLOB_AMT_PAYMENT_MAX_MEAN", g."INST_GLOB_AMT_PAYMENT_MEAN_MIN", g."INST_GLOB_AMT_PAYMENT_MEAN_MAX", g."INST_GLOB_AMT_PAYMENT_MEAN_MEAN", g."INST_GLOB_PAYMENT_DIFF_MAX_MIN", g."INST_GLOB_PAYMENT_DIFF_MAX_MAX", g."INST_GLOB_PAYMENT_DIFF_MAX_MEAN", g."INST_GLOB_PAYMENT_DIFF_MEAN_MIN", g."INST_GLOB_PAYMENT_DIFF_MEAN_MAX", g."INST_GLOB_PAYMENT_DIFF_MEAN_MEAN", g."INST_GLOB_PAYMENT_DIFF_STD_MIN", g."INST_GLOB_PAYMENT_DIFF_STD_MAX", g."INST_GLOB_PAYMENT_DIFF_STD_MEAN", g."INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MIN", g."INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MAX", g."INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MEAN", g."INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MIN", g."INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MAX", g."INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MEAN", g."INST_GLOB_PAYMENT_DELTA_DAYS_STD_MIN", g."INST_GLOB_PAYMENT_DELTA_DAYS_STD_MAX", g."INST_GLOB_PAYMENT_DELTA_DAYS_STD_MEAN", g."INST_GLOB_DPD_MAX_MIN", g."INST_GLOB_DPD_MAX_MAX", g."INST_GLOB_DPD_MAX_MEAN", g."INST_GLOB_DPD_MEAN_MIN", g."INST_GLOB_DPD_MEAN_MAX", g."INST_GLOB_DPD_MEAN_MEAN", g."INST_GLOB_OVR_PAYMENT_SUM_MIN", g."INST_GLOB_OVR_PAYMENT_SUM_MAX", g."INST_GLOB_OVR_PAYMENT_SUM_MEAN", g."INST_GLOB_OVR_PAYMENT_MEAN_MIN", g."INST_GLOB_OVR_PAYMENT_MEAN_MAX", g."INST_GLOB_OVR_PAYMENT_MEAN_MEAN", g."INST_GLOB_PARTIAL_PAYMENT_SUM_MIN", g."INST_GLOB_PARTIAL_PAYMENT_SUM_MAX", g."INST_GLOB_PARTIAL_PAYMENT_SUM_MEAN", g."INST_GLOB_PARTIAL_PAYMENT_MEAN_MIN", g."INST_GLOB_PARTIAL_PAYMENT_MEAN_MAX", g."INST_GLOB_PARTIAL_PAYMENT_MEAN_MEAN", lst."INST_LAST2_NUM_INSTALMENT_NUMBER_MAX", lst."INST_LAST2_NUM_INSTALMENT_NUMBER_MEAN", lst."INST_LAST2_DAYS_INSTALMENT_MIN", lst."INST_LAST2_DAYS_INSTALMENT_MAX", lst."INST_LAST2_DAYS_INSTALMENT_MEAN", lst."INST_LAST2_DAYS_ENTRY_PAYMENT_MIN", lst."INST_LAST2_DAYS_ENTRY_PAYMENT_MAX", lst."INST_LAST2_DAYS_ENTRY_PAYMENT_MEAN", lst."INST_LAST2_AMT_INSTALMENT_MAX", lst."INST_LAST2_AMT_INSTALMENT_MEAN", lst."INST_LAST2_AMT_PAYMENT_MAX", lst."INST_LAST2_AMT_PAYMENT_MEAN", lst."INST_LAST2_PAYMENT_DIFF_MAX", lst."INST_LAST2_PAYMENT_DIFF_MEAN", lst."INST_LAST2_PAYMENT_DIFF_STD", lst."INST_LAST2_PAYMENT_DELTA_DAYS_MAX", lst."INST_LAST2_PAYMENT_DELTA_DAYS_MEAN", lst."INST_LAST2_PAYMENT_DELTA_DAYS_STD", lst."INST_LAST2_DPD_MAX", lst."INST_LAST2_DPD_MEAN", lst."INST_LAST2_OVR_PAYMENT_SUM", lst."INST_LAST2_OVR_PAYMENT_MEAN", lst."INST_LAST2_PARTIAL_PAYMENT_SUM", lst."INST_LAST2_PARTIAL_PAYMENT_MEAN", lst."INST_LAST4_NUM_INSTALMENT_NUMBER_MAX", lst."INST_LAST4_NUM_INSTALMENT_NUMBER_MEAN", lst."INST_LAST4_DAYS_INSTALMENT_MIN", lst."INST_LAST4_DAYS_INSTALMENT_MAX", lst."INST_LAST4_DAYS_INSTALMENT_MEAN", lst."INST_LAST4_DAYS_ENTRY_PAYMENT_MIN", lst."INST_LAST4_DAYS_ENTRY_PAYMENT_MAX", lst."INST_LAST4_DAYS_ENTRY_PAYMENT_MEAN", lst."INST_LAST4_AMT_INSTALMENT_MAX", lst."INST_LAST4_AMT_INSTALMENT_MEAN", lst."INST_LAST4_AMT_PAYMENT_MAX", lst."INST_LAST4_AMT_PAYMENT_MEAN", lst."INST_LAST4_PAYMENT_DIFF_MAX", lst."INST_LAST4_PAYMENT_DIFF_MEAN", lst."INST_LAST4_PAYMENT_DIFF_STD", lst."INST_LAST4_PAYMENT_DELTA_DAYS_MAX", lst."INST_LAST4_PAYMENT_DELTA_DAYS_MEAN", lst."INST_LAST4_PAYMENT_DELTA_DAYS_STD", lst."INST_LAST4_DPD_MAX", lst."INST_LAST4_DPD_MEAN", lst."INST_LAST4_OVR_PAYMENT_SUM", lst."INST_LAST4_OVR_PAYMENT_MEAN", lst."INST_LAST4_PARTIAL_PAYMENT_SUM", lst."INST_LAST4_PARTIAL_PAYMENT_MEAN", lst."INST_LAST6_NUM_INSTALMENT_NUMBER_MAX", lst."INST_LAST6_NUM_INSTALMENT_NUMBER_MEAN", lst."INST_LAST6_DAYS_INSTALMENT_MIN", lst."INST_LAST6_DAYS_INSTALMENT_MAX", lst."INST_LAST6_DAYS_INSTALMENT_MEAN", lst."INST_LAST6_DAYS_ENTRY_PAYMENT_MIN", lst."INST_LAST6_DAYS_ENTRY_PAYMENT_MAX", lst."INST_LAST6_DAYS_ENTRY_PAYMENT_MEAN", lst."INST_LAST6_AMT_INSTALMENT_MAX", lst."INST_LAST6_AMT_INSTALMENT_MEAN", lst."INST_LAST6_AMT_PAYMENT_MAX", lst."INST_LAST6_AMT_PAYMENT_MEAN", lst."INST_LAST6_PAYMENT_DIFF_MAX", lst."INST_LAST6_PAYMENT_DIFF_MEAN", lst."INST_LAST6_PAYMENT_DIFF_STD", lst."INST_LAST6_PAYMENT_DELTA_DAYS_MAX", lst."INST_LAST6_PAYMENT_DELTA_DAYS_MEAN", lst."INST_LAST6_PAYMENT_DELTA_DAYS_STD", lst."INST_LAST6_DPD_MAX", lst."INST_LAST6_DPD_MEAN", lst."INST_LAST6_OVR_PAYMENT_SUM", lst."INST_LAST6_OVR_PAYMENT_MEAN", lst."INST_LAST6_PARTIAL_PAYMENT_SUM", lst."INST_LAST6_PARTIAL_PAYMENT_MEAN"
      FROM apps_raw a LEFT JOIN g USING (SK_ID_CURR) LEFT JOIN lst USING (SK_ID_CURR))
SELECT SK_ID_CURR, unnest([{'FEATURE': 'INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MIN', 'VALUE': CAST("INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MAX', 'VALUE': CAST("INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MEAN', 'VALUE': CAST("INST_GLOB_NUM_INSTALMENT_NUMBER_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MIN', 'VALUE': CAST("INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MAX', 'VALUE': CAST("INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_NUM_INSTALMENT_NUMBER_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MIN_MIN', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MIN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MIN_MAX', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MIN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MIN_MEAN', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MIN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MAX_MIN', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MAX_MAX', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MAX_MEAN', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MEAN_MIN', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MEAN_MAX', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_INSTALMENT_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_DAYS_INSTALMENT_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MIN', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MAX', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MEAN', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MIN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MIN', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MAX', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MEAN', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MIN', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MAX', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_DAYS_ENTRY_PAYMENT_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_INSTALMENT_MAX_MIN', 'VALUE': CAST("INST_GLOB_AMT_INSTALMENT_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_INSTALMENT_MAX_MAX', 'VALUE': CAST("INST_GLOB_AMT_INSTALMENT_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_INSTALMENT_MAX_MEAN', 'VALUE': CAST("INST_GLOB_AMT_INSTALMENT_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_INSTALMENT_MEAN_MIN', 'VALUE': CAST("INST_GLOB_AMT_INSTALMENT_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_INSTALMENT_MEAN_MAX', 'VALUE': CAST("INST_GLOB_AMT_INSTALMENT_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_INSTALMENT_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_AMT_INSTALMENT_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_PAYMENT_MAX_MIN', 'VALUE': CAST("INST_GLOB_AMT_PAYMENT_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_PAYMENT_MAX_MAX', 'VALUE': CAST("INST_GLOB_AMT_PAYMENT_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_PAYMENT_MAX_MEAN', 'VALUE': CAST("INST_GLOB_AMT_PAYMENT_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_PAYMENT_MEAN_MIN', 'VALUE': CAST("INST_GLOB_AMT_PAYMENT_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_PAYMENT_MEAN_MAX', 'VALUE': CAST("INST_GLOB_AMT_PAYMENT_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_AMT_PAYMENT_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_AMT_PAYMENT_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_MAX_MIN', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_MAX_MAX', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_MAX_MEAN', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_MEAN_MIN', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_MEAN_MAX', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_STD_MIN', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_STD_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_STD_MAX', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_STD_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DIFF_STD_MEAN', 'VALUE': CAST("INST_GLOB_PAYMENT_DIFF_STD_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MIN', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MAX', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MEAN', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MIN', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MAX', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_STD_MIN', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_STD_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_STD_MAX', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_STD_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PAYMENT_DELTA_DAYS_STD_MEAN', 'VALUE': CAST("INST_GLOB_PAYMENT_DELTA_DAYS_STD_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DPD_MAX_MIN', 'VALUE': CAST("INST_GLOB_DPD_MAX_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DPD_MAX_MAX', 'VALUE': CAST("INST_GLOB_DPD_MAX_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DPD_MAX_MEAN', 'VALUE': CAST("INST_GLOB_DPD_MAX_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DPD_MEAN_MIN', 'VALUE': CAST("INST_GLOB_DPD_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DPD_MEAN_MAX', 'VALUE': CAST("INST_GLOB_DPD_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_DPD_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_DPD_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_OVR_PAYMENT_SUM_MIN', 'VALUE': CAST("INST_GLOB_OVR_PAYMENT_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_OVR_PAYMENT_SUM_MAX', 'VALUE': CAST("INST_GLOB_OVR_PAYMENT_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_OVR_PAYMENT_SUM_MEAN', 'VALUE': CAST("INST_GLOB_OVR_PAYMENT_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_OVR_PAYMENT_MEAN_MIN', 'VALUE': CAST("INST_GLOB_OVR_PAYMENT_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_OVR_PAYMENT_MEAN_MAX', 'VALUE': CAST("INST_GLOB_OVR_PAYMENT_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_OVR_PAYMENT_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_OVR_PAYMENT_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PARTIAL_PAYMENT_SUM_MIN', 'VALUE': CAST("INST_GLOB_PARTIAL_PAYMENT_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PARTIAL_PAYMENT_SUM_MAX', 'VALUE': CAST("INST_GLOB_PARTIAL_PAYMENT_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PARTIAL_PAYMENT_SUM_MEAN', 'VALUE': CAST("INST_GLOB_PARTIAL_PAYMENT_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PARTIAL_PAYMENT_MEAN_MIN', 'VALUE': CAST("INST_GLOB_PARTIAL_PAYMENT_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PARTIAL_PAYMENT_MEAN_MAX', 'VALUE': CAST("INST_GLOB_PARTIAL_PAYMENT_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'INST_GLOB_PARTIAL_PAYMENT_MEAN_MEAN', 'VALUE': CAST("INST_GLOB_PARTIAL_PAYMENT_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_NUM_INSTALMENT_NUMBER_MAX', 'VALUE': CAST("INST_LAST2_NUM_INSTALMENT_NUMBER_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_NUM_INSTALMENT_NUMBER_MEAN', 'VALUE': CAST("INST_LAST2_NUM_INSTALMENT_NUMBER_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DAYS_INSTALMENT_MIN', 'VALUE': CAST("INST_LAST2_DAYS_INSTALMENT_MIN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DAYS_INSTALMENT_MAX', 'VALUE': CAST("INST_LAST2_DAYS_INSTALMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DAYS_INSTALMENT_MEAN', 'VALUE': CAST("INST_LAST2_DAYS_INSTALMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DAYS_ENTRY_PAYMENT_MIN', 'VALUE': CAST("INST_LAST2_DAYS_ENTRY_PAYMENT_MIN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DAYS_ENTRY_PAYMENT_MAX', 'VALUE': CAST("INST_LAST2_DAYS_ENTRY_PAYMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DAYS_ENTRY_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST2_DAYS_ENTRY_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_AMT_INSTALMENT_MAX', 'VALUE': CAST("INST_LAST2_AMT_INSTALMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_AMT_INSTALMENT_MEAN', 'VALUE': CAST("INST_LAST2_AMT_INSTALMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_AMT_PAYMENT_MAX', 'VALUE': CAST("INST_LAST2_AMT_PAYMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_AMT_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST2_AMT_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PAYMENT_DIFF_MAX', 'VALUE': CAST("INST_LAST2_PAYMENT_DIFF_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PAYMENT_DIFF_MEAN', 'VALUE': CAST("INST_LAST2_PAYMENT_DIFF_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PAYMENT_DIFF_STD', 'VALUE': CAST("INST_LAST2_PAYMENT_DIFF_STD" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PAYMENT_DELTA_DAYS_MAX', 'VALUE': CAST("INST_LAST2_PAYMENT_DELTA_DAYS_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PAYMENT_DELTA_DAYS_MEAN', 'VALUE': CAST("INST_LAST2_PAYMENT_DELTA_DAYS_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PAYMENT_DELTA_DAYS_STD', 'VALUE': CAST("INST_LAST2_PAYMENT_DELTA_DAYS_STD" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DPD_MAX', 'VALUE': CAST("INST_LAST2_DPD_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_DPD_MEAN', 'VALUE': CAST("INST_LAST2_DPD_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_OVR_PAYMENT_SUM', 'VALUE': CAST("INST_LAST2_OVR_PAYMENT_SUM" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_OVR_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST2_OVR_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PARTIAL_PAYMENT_SUM', 'VALUE': CAST("INST_LAST2_PARTIAL_PAYMENT_SUM" AS DOUBLE)}, {'FEATURE': 'INST_LAST2_PARTIAL_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST2_PARTIAL_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_NUM_INSTALMENT_NUMBER_MAX', 'VALUE': CAST("INST_LAST4_NUM_INSTALMENT_NUMBER_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_NUM_INSTALMENT_NUMBER_MEAN', 'VALUE': CAST("INST_LAST4_NUM_INSTALMENT_NUMBER_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DAYS_INSTALMENT_MIN', 'VALUE': CAST("INST_LAST4_DAYS_INSTALMENT_MIN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DAYS_INSTALMENT_MAX', 'VALUE': CAST("INST_LAST4_DAYS_INSTALMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DAYS_INSTALMENT_MEAN', 'VALUE': CAST("INST_LAST4_DAYS_INSTALMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DAYS_ENTRY_PAYMENT_MIN', 'VALUE': CAST("INST_LAST4_DAYS_ENTRY_PAYMENT_MIN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DAYS_ENTRY_PAYMENT_MAX', 'VALUE': CAST("INST_LAST4_DAYS_ENTRY_PAYMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DAYS_ENTRY_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST4_DAYS_ENTRY_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_AMT_INSTALMENT_MAX', 'VALUE': CAST("INST_LAST4_AMT_INSTALMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_AMT_INSTALMENT_MEAN', 'VALUE': CAST("INST_LAST4_AMT_INSTALMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_AMT_PAYMENT_MAX', 'VALUE': CAST("INST_LAST4_AMT_PAYMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_AMT_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST4_AMT_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PAYMENT_DIFF_MAX', 'VALUE': CAST("INST_LAST4_PAYMENT_DIFF_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PAYMENT_DIFF_MEAN', 'VALUE': CAST("INST_LAST4_PAYMENT_DIFF_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PAYMENT_DIFF_STD', 'VALUE': CAST("INST_LAST4_PAYMENT_DIFF_STD" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PAYMENT_DELTA_DAYS_MAX', 'VALUE': CAST("INST_LAST4_PAYMENT_DELTA_DAYS_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PAYMENT_DELTA_DAYS_MEAN', 'VALUE': CAST("INST_LAST4_PAYMENT_DELTA_DAYS_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PAYMENT_DELTA_DAYS_STD', 'VALUE': CAST("INST_LAST4_PAYMENT_DELTA_DAYS_STD" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DPD_MAX', 'VALUE': CAST("INST_LAST4_DPD_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_DPD_MEAN', 'VALUE': CAST("INST_LAST4_DPD_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_OVR_PAYMENT_SUM', 'VALUE': CAST("INST_LAST4_OVR_PAYMENT_SUM" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_OVR_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST4_OVR_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PARTIAL_PAYMENT_SUM', 'VALUE': CAST("INST_LAST4_PARTIAL_PAYMENT_SUM" AS DOUBLE)}, {'FEATURE': 'INST_LAST4_PARTIAL_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST4_PARTIAL_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_NUM_INSTALMENT_NUMBER_MAX', 'VALUE': CAST("INST_LAST6_NUM_INSTALMENT_NUMBER_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_NUM_INSTALMENT_NUMBER_MEAN', 'VALUE': CAST("INST_LAST6_NUM_INSTALMENT_NUMBER_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DAYS_INSTALMENT_MIN', 'VALUE': CAST("INST_LAST6_DAYS_INSTALMENT_MIN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DAYS_INSTALMENT_MAX', 'VALUE': CAST("INST_LAST6_DAYS_INSTALMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DAYS_INSTALMENT_MEAN', 'VALUE': CAST("INST_LAST6_DAYS_INSTALMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DAYS_ENTRY_PAYMENT_MIN', 'VALUE': CAST("INST_LAST6_DAYS_ENTRY_PAYMENT_MIN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DAYS_ENTRY_PAYMENT_MAX', 'VALUE': CAST("INST_LAST6_DAYS_ENTRY_PAYMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DAYS_ENTRY_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST6_DAYS_ENTRY_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_AMT_INSTALMENT_MAX', 'VALUE': CAST("INST_LAST6_AMT_INSTALMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_AMT_INSTALMENT_MEAN', 'VALUE': CAST("INST_LAST6_AMT_INSTALMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_AMT_PAYMENT_MAX', 'VALUE': CAST("INST_LAST6_AMT_PAYMENT_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_AMT_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST6_AMT_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PAYMENT_DIFF_MAX', 'VALUE': CAST("INST_LAST6_PAYMENT_DIFF_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PAYMENT_DIFF_MEAN', 'VALUE': CAST("INST_LAST6_PAYMENT_DIFF_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PAYMENT_DIFF_STD', 'VALUE': CAST("INST_LAST6_PAYMENT_DIFF_STD" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PAYMENT_DELTA_DAYS_MAX', 'VALUE': CAST("INST_LAST6_PAYMENT_DELTA_DAYS_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PAYMENT_DELTA_DAYS_MEAN', 'VALUE': CAST("INST_LAST6_PAYMENT_DELTA_DAYS_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PAYMENT_DELTA_DAYS_STD', 'VALUE': CAST("INST_LAST6_PAYMENT_DELTA_DAYS_STD" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DPD_MAX', 'VALUE': CAST("INST_LAST6_DPD_MAX" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_DPD_MEAN', 'VALUE': CAST("INST_LAST6_DPD_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_OVR_PAYMENT_SUM', 'VALUE': CAST("INST_LAST6_OVR_PAYMENT_SUM" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_OVR_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST6_OVR_PAYMENT_MEAN" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PARTIAL_PAYMENT_SUM', 'VALUE': CAST("INST_LAST6_PARTIAL_PAYMENT_SUM" AS DOUBLE)}, {'FEATURE': 'INST_LAST6_PARTIAL_PAYMENT_MEAN', 'VALUE': CAST("INST_LAST6_PARTIAL_PAYMENT_MEAN" AS DOUBLE)}], recursive := true) FROM w
