-- Current annuity and credit over the max and mean of approved earlier applications.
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
prev AS (
  SELECT * REPLACE (
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
    CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION,
    CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT,
    CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END AS AMT_DOWN_PAYMENT,
    CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE,
    nullif(DAYS_FIRST_DRAWING, 365243) AS DAYS_FIRST_DRAWING,
    nullif(DAYS_FIRST_DUE, 365243) AS DAYS_FIRST_DUE,
    nullif(DAYS_LAST_DUE_1ST_VERSION, 365243) AS DAYS_LAST_DUE_1ST_VERSION,
    nullif(DAYS_LAST_DUE, 365243) AS DAYS_LAST_DUE,
    nullif(DAYS_TERMINATION, 365243) AS DAYS_TERMINATION
  ) FROM previous_application WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL
),
prev_rows AS (
  SELECT *,
    AMT_CREDIT / nullif(AMT_APPLICATION, 0) AS AMT_CREDIT_to_AMT_APPLICATION,
    AMT_CREDIT - AMT_GOODS_PRICE AS AMT_CREDIT_diff_AMT_GOODS_PRICE,
    DAYS_FIRST_DUE - DAYS_LAST_DUE_1ST_VERSION AS DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1
  FROM prev
),
prev_block AS (
  SELECT SK_ID_CURR,
    CAST(min("AMT_ANNUITY") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_ANNUITY_MIN_APPROVED",
    CAST(max("AMT_ANNUITY") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_ANNUITY_MAX_APPROVED",
    CAST(avg("AMT_ANNUITY") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_ANNUITY_MEAN_APPROVED",
    CAST(min("AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_APPLICATION_MIN_APPROVED",
    CAST(max("AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_APPLICATION_MAX_APPROVED",
    CAST(avg("AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_APPLICATION_MEAN_APPROVED",
    CAST(min("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_MIN_APPROVED",
    CAST(max("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_MAX_APPROVED",
    CAST(avg("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_MEAN_APPROVED",
    CAST(stddev_samp("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_STD_APPROVED",
    CAST(min("AMT_CREDIT_to_AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_to_AMT_APPLICATION_MIN_APPROVED",
    CAST(avg("AMT_CREDIT_to_AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_to_AMT_APPLICATION_MEAN_APPROVED",
    CAST(avg("AMT_GOODS_PRICE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_GOODS_PRICE_MEAN_APPROVED",
    CAST(max("AMT_CREDIT_diff_AMT_GOODS_PRICE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_diff_AMT_GOODS_PRICE_MAX_APPROVED",
    CAST(avg("AMT_CREDIT_diff_AMT_GOODS_PRICE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_diff_AMT_GOODS_PRICE_MEAN_APPROVED",
    CAST(min("DAYS_DECISION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_DECISION_MIN_APPROVED",
    CAST(max("DAYS_DECISION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_DECISION_MAX_APPROVED",
    CAST(avg("DAYS_DECISION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_DECISION_MEAN_APPROVED",
    CAST(min("CNT_PAYMENT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_CNT_PAYMENT_MIN_APPROVED",
    CAST(max("CNT_PAYMENT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_CNT_PAYMENT_MAX_APPROVED",
    CAST(avg("CNT_PAYMENT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_CNT_PAYMENT_MEAN_APPROVED",
    CAST(max("DAYS_FIRST_DUE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_FIRST_DUE_MAX_APPROVED",
    CAST(avg("DAYS_FIRST_DUE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_FIRST_DUE_MEAN_APPROVED",
    CAST(max("DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1_MAX_APPROVED",
    CAST(avg("DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_FIRST_DUE_diff_DAYS_LAST_DUE_V1_MEAN_APPROVED",
    CAST(max("DAYS_LAST_DUE_1ST_VERSION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_LAST_DUE_1ST_VERSION_MAX_APPROVED",
    CAST(avg("DAYS_LAST_DUE_1ST_VERSION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_LAST_DUE_1ST_VERSION_MEAN_APPROVED",
    CAST(max("DAYS_TERMINATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_TERMINATION_MAX_APPROVED",
    CAST(avg("DAYS_TERMINATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS "PREV_APP_DAYS_TERMINATION_MEAN_APPROVED",
    CAST(min("AMT_ANNUITY") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_ANNUITY_MIN_REFUSED",
    CAST(max("AMT_ANNUITY") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_ANNUITY_MAX_REFUSED",
    CAST(avg("AMT_ANNUITY") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_ANNUITY_MEAN_REFUSED",
    CAST(min("AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_APPLICATION_MIN_REFUSED",
    CAST(max("AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_APPLICATION_MAX_REFUSED",
    CAST(avg("AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_APPLICATION_MEAN_REFUSED",
    CAST(min("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_MIN_REFUSED",
    CAST(max("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_MAX_REFUSED",
    CAST(avg("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_MEAN_REFUSED",
    CAST(stddev_samp("AMT_CREDIT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_STD_REFUSED",
    CAST(min("AMT_CREDIT_to_AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_to_AMT_APPLICATION_MIN_REFUSED",
    CAST(avg("AMT_CREDIT_to_AMT_APPLICATION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_to_AMT_APPLICATION_MEAN_REFUSED",
    CAST(avg("AMT_GOODS_PRICE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_GOODS_PRICE_MEAN_REFUSED",
    CAST(max("AMT_CREDIT_diff_AMT_GOODS_PRICE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_diff_AMT_GOODS_PRICE_MAX_REFUSED",
    CAST(avg("AMT_CREDIT_diff_AMT_GOODS_PRICE") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_AMT_CREDIT_diff_AMT_GOODS_PRICE_MEAN_REFUSED",
    CAST(min("DAYS_DECISION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_DAYS_DECISION_MIN_REFUSED",
    CAST(max("DAYS_DECISION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_DAYS_DECISION_MAX_REFUSED",
    CAST(avg("DAYS_DECISION") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_DAYS_DECISION_MEAN_REFUSED",
    CAST(min("CNT_PAYMENT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_CNT_PAYMENT_MIN_REFUSED",
    CAST(max("CNT_PAYMENT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_CNT_PAYMENT_MAX_REFUSED",
    CAST(avg("CNT_PAYMENT") FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS "PREV_APP_CNT_PAYMENT_MEAN_REFUSED"
  FROM prev_rows GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
  a.AMT_ANNUITY / nullif(p.PREV_APP_AMT_ANNUITY_MAX_APPROVED, 0) AS AMT_ANNUITY_to_PREV_APP_AMT_ANNUITY_MAX_APPROVED,
  a.AMT_ANNUITY / nullif(p.PREV_APP_AMT_ANNUITY_MEAN_APPROVED, 0) AS AMT_ANNUITY_to_PREV_APP_AMT_ANNUITY_MEAN_APPROVED,
  a.AMT_CREDIT / nullif(p.PREV_APP_AMT_CREDIT_MAX_APPROVED, 0) AS AMT_CREDIT_to_PREV_APP_AMT_CREDIT_MAX_APPROVED,
  a.AMT_CREDIT / nullif(p.PREV_APP_AMT_CREDIT_MEAN_APPROVED, 0) AS AMT_CREDIT_to_PREV_APP_AMT_CREDIT_MEAN_APPROVED
FROM apps_raw a LEFT JOIN prev_block p USING (SK_ID_CURR)
