-- 104 bureau features per application in long form (FEATURE, VALUE).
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
bureau_raw AS (
  SELECT * REPLACE (
    CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS AMT_CREDIT_MAX_OVERDUE,
    CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM,
    CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT,
    CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END AS AMT_CREDIT_SUM_LIMIT,
    CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS AMT_CREDIT_SUM_OVERDUE,
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY
  ) FROM bureau WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_CURR IS NOT NULL
),
bureau_clean AS (
  SELECT * REPLACE (CASE WHEN AMT_CREDIT_SUM_DEBT < 0 THEN 0.0 ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT)
  FROM bureau_raw
),
b AS (
  SELECT *,
    abs(floor(floor(DAYS_CREDIT / 30) / 12)) AS CREDIT_AGE,
    row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT DESC NULLS LAST, SK_ID_BUREAU) AS ROW_NUM
  FROM bureau_clean
),
bg AS (
  SELECT SK_ID_CURR,
    CAST(count_if(CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_CRED_Active",
    CAST(count_if(CREDIT_ACTIVE = 'Bad debt') AS DOUBLE) AS "BKI_CRED_Bad debt",
    CAST(count_if(CREDIT_ACTIVE = 'Closed') AS DOUBLE) AS "BKI_CRED_Closed",
    CAST(count_if(CREDIT_ACTIVE = 'Sold') AS DOUBLE) AS "BKI_CRED_Sold",
    CASE WHEN count_if(CREDIT_ACTIVE = 'Active') > 0 THEN 1 - coalesce(sum(AMT_CREDIT_SUM_DEBT) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) / nullif(coalesce(sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0), 0) END AS BKI_REPAYMENT,
    CAST(min("DAYS_CREDIT") AS DOUBLE) AS "BKI_GLOB_DAYS_CREDIT_MIN",
    CAST(max("DAYS_CREDIT") AS DOUBLE) AS "BKI_GLOB_DAYS_CREDIT_MAX",
    CAST(avg("DAYS_CREDIT") AS DOUBLE) AS "BKI_GLOB_DAYS_CREDIT_MEAN",
    CAST(min("CREDIT_AGE") AS DOUBLE) AS "BKI_GLOB_CREDIT_AGE_MIN",
    CAST(max("CREDIT_AGE") AS DOUBLE) AS "BKI_GLOB_CREDIT_AGE_MAX",
    CAST(avg("CREDIT_AGE") AS DOUBLE) AS "BKI_GLOB_CREDIT_AGE_MEAN",
    CAST(max("CREDIT_DAY_OVERDUE") AS DOUBLE) AS "BKI_GLOB_CREDIT_DAY_OVERDUE_MAX",
    CAST(avg("CREDIT_DAY_OVERDUE") AS DOUBLE) AS "BKI_GLOB_CREDIT_DAY_OVERDUE_MEAN",
    CAST(max("AMT_CREDIT_MAX_OVERDUE") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MAX",
    CAST(avg("AMT_CREDIT_MAX_OVERDUE") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MEAN",
    CAST(stddev_samp("AMT_CREDIT_MAX_OVERDUE") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_STD",
    CAST(coalesce(sum("CNT_CREDIT_PROLONG"), 0) AS DOUBLE) AS "BKI_GLOB_CNT_CREDIT_PROLONG_SUM",
    CAST(min("AMT_CREDIT_SUM") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_SUM_MIN",
    CAST(max("AMT_CREDIT_SUM") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_SUM_MAX",
    CAST(avg("AMT_CREDIT_SUM") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_SUM_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_SUM_STD",
    CAST(max("AMT_CREDIT_SUM_DEBT") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_SUM_DEBT_MAX",
    CAST(avg("AMT_CREDIT_SUM_DEBT") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_SUM_DEBT_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM_DEBT") AS DOUBLE) AS "BKI_GLOB_AMT_CREDIT_SUM_DEBT_STD",
    CAST(min("DAYS_CREDIT") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_DAYS_CREDIT_MIN",
    CAST(max("DAYS_CREDIT") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_DAYS_CREDIT_MAX",
    CAST(avg("DAYS_CREDIT") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_DAYS_CREDIT_MEAN",
    CAST(min("CREDIT_AGE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_CREDIT_AGE_MIN",
    CAST(max("CREDIT_AGE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_CREDIT_AGE_MAX",
    CAST(avg("CREDIT_AGE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_CREDIT_AGE_MEAN",
    CAST(max("CREDIT_DAY_OVERDUE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_CREDIT_DAY_OVERDUE_MAX",
    CAST(avg("CREDIT_DAY_OVERDUE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_CREDIT_DAY_OVERDUE_MEAN",
    CAST(max("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX",
    CAST(avg("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN",
    CAST(stddev_samp("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_STD",
    CAST(CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN coalesce(sum("CNT_CREDIT_PROLONG") FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) END AS DOUBLE) AS "BKI_ACTIVE_CNT_CREDIT_PROLONG_SUM",
    CAST(min("AMT_CREDIT_SUM") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_SUM_MIN",
    CAST(max("AMT_CREDIT_SUM") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_SUM_MAX",
    CAST(avg("AMT_CREDIT_SUM") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_SUM_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_SUM_STD",
    CAST(max("AMT_CREDIT_SUM_DEBT") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MAX",
    CAST(avg("AMT_CREDIT_SUM_DEBT") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM_DEBT") FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS "BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_STD",
    CAST(min("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_DAYS_CREDIT_MIN",
    CAST(max("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_DAYS_CREDIT_MAX",
    CAST(avg("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_DAYS_CREDIT_MEAN",
    CAST(min("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_CREDIT_AGE_MIN",
    CAST(max("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_CREDIT_AGE_MAX",
    CAST(avg("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_CREDIT_AGE_MEAN",
    CAST(max("CREDIT_DAY_OVERDUE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_CREDIT_DAY_OVERDUE_MAX",
    CAST(avg("CREDIT_DAY_OVERDUE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_CREDIT_DAY_OVERDUE_MEAN",
    CAST(max("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MAX",
    CAST(avg("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MEAN",
    CAST(stddev_samp("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_STD",
    CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 2) > 0 THEN coalesce(sum("CNT_CREDIT_PROLONG") FILTER (WHERE ROW_NUM <= 2), 0) END AS DOUBLE) AS "BKI_LAST2_CNT_CREDIT_PROLONG_SUM",
    CAST(min("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_SUM_MIN",
    CAST(max("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_SUM_MAX",
    CAST(avg("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_SUM_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_SUM_STD",
    CAST(max("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_SUM_DEBT_MAX",
    CAST(avg("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_SUM_DEBT_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 2) AS DOUBLE) AS "BKI_LAST2_AMT_CREDIT_SUM_DEBT_STD",
    CAST(min("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_DAYS_CREDIT_MIN",
    CAST(max("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_DAYS_CREDIT_MAX",
    CAST(avg("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_DAYS_CREDIT_MEAN",
    CAST(min("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_CREDIT_AGE_MIN",
    CAST(max("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_CREDIT_AGE_MAX",
    CAST(avg("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_CREDIT_AGE_MEAN",
    CAST(max("CREDIT_DAY_OVERDUE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_CREDIT_DAY_OVERDUE_MAX",
    CAST(avg("CREDIT_DAY_OVERDUE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_CREDIT_DAY_OVERDUE_MEAN",
    CAST(max("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MAX",
    CAST(avg("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MEAN",
    CAST(stddev_samp("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_STD",
    CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 4) > 0 THEN coalesce(sum("CNT_CREDIT_PROLONG") FILTER (WHERE ROW_NUM <= 4), 0) END AS DOUBLE) AS "BKI_LAST4_CNT_CREDIT_PROLONG_SUM",
    CAST(min("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_SUM_MIN",
    CAST(max("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_SUM_MAX",
    CAST(avg("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_SUM_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_SUM_STD",
    CAST(max("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_SUM_DEBT_MAX",
    CAST(avg("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_SUM_DEBT_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 4) AS DOUBLE) AS "BKI_LAST4_AMT_CREDIT_SUM_DEBT_STD",
    CAST(min("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_DAYS_CREDIT_MIN",
    CAST(max("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_DAYS_CREDIT_MAX",
    CAST(avg("DAYS_CREDIT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_DAYS_CREDIT_MEAN",
    CAST(min("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_CREDIT_AGE_MIN",
    CAST(max("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_CREDIT_AGE_MAX",
    CAST(avg("CREDIT_AGE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_CREDIT_AGE_MEAN",
    CAST(max("CREDIT_DAY_OVERDUE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_CREDIT_DAY_OVERDUE_MAX",
    CAST(avg("CREDIT_DAY_OVERDUE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_CREDIT_DAY_OVERDUE_MEAN",
    CAST(max("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MAX",
    CAST(avg("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MEAN",
    CAST(stddev_samp("AMT_CREDIT_MAX_OVERDUE") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_STD",
    CAST(CASE WHEN count(*) FILTER (WHERE ROW_NUM <= 6) > 0 THEN coalesce(sum("CNT_CREDIT_PROLONG") FILTER (WHERE ROW_NUM <= 6), 0) END AS DOUBLE) AS "BKI_LAST6_CNT_CREDIT_PROLONG_SUM",
    CAST(min("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_SUM_MIN",
    CAST(max("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_SUM_MAX",
    CAST(avg("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_SUM_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_SUM_STD",
    CAST(max("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_SUM_DEBT_MAX",
    CAST(avg("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_SUM_DEBT_MEAN",
    CAST(stddev_samp("AMT_CREDIT_SUM_DEBT") FILTER (WHERE ROW_NUM <= 6) AS DOUBLE) AS "BKI_LAST6_AMT_CREDIT_SUM_DEBT_STD"
  FROM b GROUP BY SK_ID_CURR
),
bureau_block AS (
  SELECT *,
    "BKI_CRED_Active" / nullif(("BKI_CRED_Active" + "BKI_CRED_Bad debt" + "BKI_CRED_Closed" + "BKI_CRED_Sold"), 0) AS "BKI_CRED_Active_PCT",
    "BKI_CRED_Bad debt" / nullif(("BKI_CRED_Active" + "BKI_CRED_Bad debt" + "BKI_CRED_Closed" + "BKI_CRED_Sold") + coalesce("BKI_CRED_Active_PCT", 0), 0) AS "BKI_CRED_Bad debt_PCT",
    "BKI_CRED_Closed" / nullif(("BKI_CRED_Active" + "BKI_CRED_Bad debt" + "BKI_CRED_Closed" + "BKI_CRED_Sold") + coalesce("BKI_CRED_Active_PCT", 0) + coalesce("BKI_CRED_Bad debt_PCT", 0), 0) AS "BKI_CRED_Closed_PCT",
    "BKI_CRED_Sold" / nullif(("BKI_CRED_Active" + "BKI_CRED_Bad debt" + "BKI_CRED_Closed" + "BKI_CRED_Sold") + coalesce("BKI_CRED_Active_PCT", 0) + coalesce("BKI_CRED_Bad debt_PCT", 0) + coalesce("BKI_CRED_Closed_PCT", 0), 0) AS "BKI_CRED_Sold_PCT"
  FROM bg
),
w AS (SELECT a.SK_ID_CURR, k."BKI_CRED_Active", k."BKI_CRED_Bad debt", k."BKI_CRED_Closed", k."BKI_CRED_Sold", k."BKI_CRED_Active_PCT", k."BKI_CRED_Bad debt_PCT", k."BKI_CRED_Closed_PCT", k."BKI_CRED_Sold_PCT", k."BKI_REPAYMENT", k."BKI_GLOB_DAYS_CREDIT_MIN", k."BKI_GLOB_DAYS_CREDIT_MAX", k."BKI_GLOB_DAYS_CREDIT_MEAN", k."BKI_GLOB_CREDIT_AGE_MIN", k."BKI_GLOB_CREDIT_AGE_MAX", k."BKI_GLOB_CREDIT_AGE_MEAN", k."BKI_GLOB_CREDIT_DAY_OVERDUE_MAX", k."BKI_GLOB_CREDIT_DAY_OVERDUE_MEAN", k."BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MAX", k."BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MEAN", k."BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_STD", k."BKI_GLOB_CNT_CREDIT_PROLONG_SUM", k."BKI_GLOB_AMT_CREDIT_SUM_MIN", k."BKI_GLOB_AMT_CREDIT_SUM_MAX", k."BKI_GLOB_AMT_CREDIT_SUM_MEAN", k."BKI_GLOB_AMT_CREDIT_SUM_STD", k."BKI_GLOB_AMT_CREDIT_SUM_DEBT_MAX", k."BKI_GLOB_AMT_CREDIT_SUM_DEBT_MEAN", k."BKI_GLOB_AMT_CREDIT_SUM_DEBT_STD", k."BKI_ACTIVE_DAYS_CREDIT_MIN", k."BKI_ACTIVE_DAYS_CREDIT_MAX", k."BKI_ACTIVE_DAYS_CREDIT_MEAN", k."BKI_ACTIVE_CREDIT_AGE_MIN", k."BKI_ACTIVE_CREDIT_AGE_MAX", k."BKI_ACTIVE_CREDIT_AGE_MEAN", k."BKI_ACTIVE_CREDIT_DAY_OVERDUE_MAX", k."BKI_ACTIVE_CREDIT_DAY_OVERDUE_MEAN", k."BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX", k."BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN", k."BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_STD", k."BKI_ACTIVE_CNT_CREDIT_PROLONG_SUM", k."BKI_ACTIVE_AMT_CREDIT_SUM_MIN", k."BKI_ACTIVE_AMT_CREDIT_SUM_MAX", k."BKI_ACTIVE_AMT_CREDIT_SUM_MEAN", k."BKI_ACTIVE_AMT_CREDIT_SUM_STD", k."BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MAX", k."BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN", k."BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_STD", k."BKI_LAST2_DAYS_CREDIT_MIN", k."BKI_LAST2_DAYS_CREDIT_MAX", k."BKI_LAST2_DAYS_CREDIT_MEAN", k."BKI_LAST2_CREDIT_AGE_MIN", k."BKI_LAST2_CREDIT_AGE_MAX", k."BKI_LAST2_CREDIT_AGE_MEAN", k."BKI_LAST2_CREDIT_DAY_OVERDUE_MAX", k."BKI_LAST2_CREDIT_DAY_OVERDUE_MEAN", k."BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MAX", k."BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MEAN", k."BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_STD", k."BKI_LAST2_CNT_CREDIT_PROLONG_SUM", k."BKI_LAST2_AMT_CREDIT_SUM_MIN", k."BKI_LAST2_AMT_CREDIT_SUM_MAX", k."BKI_LAST2_AMT_CREDIT_SUM_MEAN", k."BKI_LAST2_AMT_CREDIT_SUM_STD", k."BKI_LAST2_AMT_CREDIT_SUM_DEBT_MAX", k."BKI_LAST2_AMT_CREDIT_SUM_DEBT_MEAN", k."BKI_LAST2_AMT_CREDIT_SUM_DEBT_STD", k."BKI_LAST4_DAYS_CREDIT_MIN", k."BKI_LAST4_DAYS_CREDIT_MAX", k."BKI_LAST4_DAYS_CREDIT_MEAN", k."BKI_LAST4_CREDIT_AGE_MIN", k."BKI_LAST4_CREDIT_AGE_MAX", k."BKI_LAST4_CREDIT_AGE_MEAN", k."BKI_LAST4_CREDIT_DAY_OVERDUE_MAX", k."BKI_LAST4_CREDIT_DAY_OVERDUE_MEAN", k."BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MAX", k."BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MEAN", k."BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_STD", k."BKI_LAST4_CNT_CREDIT_PROLONG_SUM", k."BKI_LAST4_AMT_CREDIT_SUM_MIN", k."BKI_LAST4_AMT_CREDIT_SUM_MAX", k."BKI_LAST4_AMT_CREDIT_SUM_MEAN", k."BKI_LAST4_AMT_CREDIT_SUM_STD", k."BKI_LAST4_AMT_CREDIT_SUM_DEBT_MAX", k."BKI_LAST4_AMT_CREDIT_SUM_DEBT_MEAN", k."BKI_LAST4_AMT_CREDIT_SUM_DEBT_STD", k."BKI_LAST6_DAYS_CREDIT_MIN", k."BKI_LAST6_DAYS_CREDIT_MAX", k."BKI_LAST6_DAYS_CREDIT_MEAN", k."BKI_LAST6_CREDIT_AGE_MIN", k."BKI_LAST6_CREDIT_AGE_MAX", k."BKI_LAST6_CREDIT_AGE_MEAN", k."BKI_LAST6_CREDIT_DAY_OVERDUE_MAX", k."BKI_LAST6_CREDIT_DAY_OVERDUE_MEAN", k."BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MAX", k."BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MEAN", k."BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_STD", k."BKI_LAST6_CNT_CREDIT_PROLONG_SUM", k."BKI_LAST6_AMT_CREDIT_SUM_MIN", k."BKI_LAST6_AMT_CREDIT_SUM_MAX", k."BKI_LAST6_AMT_CREDIT_SUM_MEAN", k."BKI_LAST6_AMT_CREDIT_SUM_STD", k."BKI_LAST6_AMT_CREDIT_SUM_DEBT_MAX", k."BKI_LAST6_AMT_CREDIT_SUM_DEBT_MEAN", k."BKI_LAST6_AMT_CREDIT_SUM_DEBT_STD" FROM apps_raw a LEFT JOIN bureau_block k USING (SK_ID_CURR))
SELECT SK_ID_CURR, unnest([{'FEATURE': 'BKI_CRED_Active', 'VALUE': CAST("BKI_CRED_Active" AS DOUBLE)}, {'FEATURE': 'BKI_CRED_Bad debt', 'VALUE': CAST("BKI_CRED_Bad debt" AS DOUBLE)}, {'FEATURE': 'BKI_CRED_Closed', 'VALUE': CAST("BKI_CRED_Closed" AS DOUBLE)}, {'FEATURE': 'BKI_CRED_Sold', 'VALUE': CAST("BKI_CRED_Sold" AS DOUBLE)}, {'FEATURE': 'BKI_CRED_Active_PCT', 'VALUE': CAST("BKI_CRED_Active_PCT" AS DOUBLE)}, {'FEATURE': 'BKI_CRED_Bad debt_PCT', 'VALUE': CAST("BKI_CRED_Bad debt_PCT" AS DOUBLE)}, {'FEATURE': 'BKI_CRED_Closed_PCT', 'VALUE': CAST("BKI_CRED_Closed_PCT" AS DOUBLE)}, {'FEATURE': 'BKI_CRED_Sold_PCT', 'VALUE': CAST("BKI_CRED_Sold_PCT" AS DOUBLE)}, {'FEATURE': 'BKI_REPAYMENT', 'VALUE': CAST("BKI_REPAYMENT" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_DAYS_CREDIT_MIN', 'VALUE': CAST("BKI_GLOB_DAYS_CREDIT_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_DAYS_CREDIT_MAX', 'VALUE': CAST("BKI_GLOB_DAYS_CREDIT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_DAYS_CREDIT_MEAN', 'VALUE': CAST("BKI_GLOB_DAYS_CREDIT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_CREDIT_AGE_MIN', 'VALUE': CAST("BKI_GLOB_CREDIT_AGE_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_CREDIT_AGE_MAX', 'VALUE': CAST("BKI_GLOB_CREDIT_AGE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_CREDIT_AGE_MEAN', 'VALUE': CAST("BKI_GLOB_CREDIT_AGE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_CREDIT_DAY_OVERDUE_MAX', 'VALUE': CAST("BKI_GLOB_CREDIT_DAY_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_CREDIT_DAY_OVERDUE_MEAN', 'VALUE': CAST("BKI_GLOB_CREDIT_DAY_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MAX', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MEAN', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_STD', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_MAX_OVERDUE_STD" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_CNT_CREDIT_PROLONG_SUM', 'VALUE': CAST("BKI_GLOB_CNT_CREDIT_PROLONG_SUM" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_SUM_MIN', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_SUM_MAX', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_SUM_MEAN', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_SUM_STD', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_SUM_STD" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_SUM_DEBT_MAX', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_SUM_DEBT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_SUM_DEBT_MEAN', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_SUM_DEBT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_GLOB_AMT_CREDIT_SUM_DEBT_STD', 'VALUE': CAST("BKI_GLOB_AMT_CREDIT_SUM_DEBT_STD" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_DAYS_CREDIT_MIN', 'VALUE': CAST("BKI_ACTIVE_DAYS_CREDIT_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_DAYS_CREDIT_MAX', 'VALUE': CAST("BKI_ACTIVE_DAYS_CREDIT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_DAYS_CREDIT_MEAN', 'VALUE': CAST("BKI_ACTIVE_DAYS_CREDIT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_CREDIT_AGE_MIN', 'VALUE': CAST("BKI_ACTIVE_CREDIT_AGE_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_CREDIT_AGE_MAX', 'VALUE': CAST("BKI_ACTIVE_CREDIT_AGE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_CREDIT_AGE_MEAN', 'VALUE': CAST("BKI_ACTIVE_CREDIT_AGE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_CREDIT_DAY_OVERDUE_MAX', 'VALUE': CAST("BKI_ACTIVE_CREDIT_DAY_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_CREDIT_DAY_OVERDUE_MEAN', 'VALUE': CAST("BKI_ACTIVE_CREDIT_DAY_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_STD', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_MAX_OVERDUE_STD" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_CNT_CREDIT_PROLONG_SUM', 'VALUE': CAST("BKI_ACTIVE_CNT_CREDIT_PROLONG_SUM" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_SUM_MIN', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_SUM_MAX', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_SUM_MEAN', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_SUM_STD', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_SUM_STD" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MAX', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_STD', 'VALUE': CAST("BKI_ACTIVE_AMT_CREDIT_SUM_DEBT_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_DAYS_CREDIT_MIN', 'VALUE': CAST("BKI_LAST2_DAYS_CREDIT_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_DAYS_CREDIT_MAX', 'VALUE': CAST("BKI_LAST2_DAYS_CREDIT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_DAYS_CREDIT_MEAN', 'VALUE': CAST("BKI_LAST2_DAYS_CREDIT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_CREDIT_AGE_MIN', 'VALUE': CAST("BKI_LAST2_CREDIT_AGE_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_CREDIT_AGE_MAX', 'VALUE': CAST("BKI_LAST2_CREDIT_AGE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_CREDIT_AGE_MEAN', 'VALUE': CAST("BKI_LAST2_CREDIT_AGE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_CREDIT_DAY_OVERDUE_MAX', 'VALUE': CAST("BKI_LAST2_CREDIT_DAY_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_CREDIT_DAY_OVERDUE_MEAN', 'VALUE': CAST("BKI_LAST2_CREDIT_DAY_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MAX', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MEAN', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_STD', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_MAX_OVERDUE_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_CNT_CREDIT_PROLONG_SUM', 'VALUE': CAST("BKI_LAST2_CNT_CREDIT_PROLONG_SUM" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_SUM_MIN', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_SUM_MAX', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_SUM_MEAN', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_SUM_STD', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_SUM_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_SUM_DEBT_MAX', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_SUM_DEBT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_SUM_DEBT_MEAN', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_SUM_DEBT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST2_AMT_CREDIT_SUM_DEBT_STD', 'VALUE': CAST("BKI_LAST2_AMT_CREDIT_SUM_DEBT_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_DAYS_CREDIT_MIN', 'VALUE': CAST("BKI_LAST4_DAYS_CREDIT_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_DAYS_CREDIT_MAX', 'VALUE': CAST("BKI_LAST4_DAYS_CREDIT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_DAYS_CREDIT_MEAN', 'VALUE': CAST("BKI_LAST4_DAYS_CREDIT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_CREDIT_AGE_MIN', 'VALUE': CAST("BKI_LAST4_CREDIT_AGE_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_CREDIT_AGE_MAX', 'VALUE': CAST("BKI_LAST4_CREDIT_AGE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_CREDIT_AGE_MEAN', 'VALUE': CAST("BKI_LAST4_CREDIT_AGE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_CREDIT_DAY_OVERDUE_MAX', 'VALUE': CAST("BKI_LAST4_CREDIT_DAY_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_CREDIT_DAY_OVERDUE_MEAN', 'VALUE': CAST("BKI_LAST4_CREDIT_DAY_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MAX', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MEAN', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_STD', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_MAX_OVERDUE_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_CNT_CREDIT_PROLONG_SUM', 'VALUE': CAST("BKI_LAST4_CNT_CREDIT_PROLONG_SUM" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_SUM_MIN', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_SUM_MAX', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_SUM_MEAN', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_SUM_STD', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_SUM_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_SUM_DEBT_MAX', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_SUM_DEBT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_SUM_DEBT_MEAN', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_SUM_DEBT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST4_AMT_CREDIT_SUM_DEBT_STD', 'VALUE': CAST("BKI_LAST4_AMT_CREDIT_SUM_DEBT_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_DAYS_CREDIT_MIN', 'VALUE': CAST("BKI_LAST6_DAYS_CREDIT_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_DAYS_CREDIT_MAX', 'VALUE': CAST("BKI_LAST6_DAYS_CREDIT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_DAYS_CREDIT_MEAN', 'VALUE': CAST("BKI_LAST6_DAYS_CREDIT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_CREDIT_AGE_MIN', 'VALUE': CAST("BKI_LAST6_CREDIT_AGE_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_CREDIT_AGE_MAX', 'VALUE': CAST("BKI_LAST6_CREDIT_AGE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_CREDIT_AGE_MEAN', 'VALUE': CAST("BKI_LAST6_CREDIT_AGE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_CREDIT_DAY_OVERDUE_MAX', 'VALUE': CAST("BKI_LAST6_CREDIT_DAY_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_CREDIT_DAY_OVERDUE_MEAN', 'VALUE': CAST("BKI_LAST6_CREDIT_DAY_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MAX', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MEAN', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_STD', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_MAX_OVERDUE_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_CNT_CREDIT_PROLONG_SUM', 'VALUE': CAST("BKI_LAST6_CNT_CREDIT_PROLONG_SUM" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_SUM_MIN', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_SUM_MAX', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_SUM_MEAN', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_SUM_STD', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_SUM_STD" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_SUM_DEBT_MAX', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_SUM_DEBT_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_SUM_DEBT_MEAN', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_SUM_DEBT_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_LAST6_AMT_CREDIT_SUM_DEBT_STD', 'VALUE': CAST("BKI_LAST6_AMT_CREDIT_SUM_DEBT_STD" AS DOUBLE)}], recursive := true) FROM w
