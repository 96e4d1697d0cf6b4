-- 72 monthly-delinquency features per application in long form.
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
bb AS (
  SELECT *,
    CASE STATUS WHEN 'X' THEN -1 WHEN 'C' THEN 0 WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2
                WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 END AS sev,
    row_number() OVER (PARTITION BY SK_ID_BUREAU ORDER BY MONTHS_BALANCE DESC, STATUS) AS rn
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL
),
credit AS (
  SELECT SK_ID_BUREAU,
    CAST(avg(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_0_MEAN,
    CAST(sum(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_0_SUM,
    CAST(avg(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_1_MEAN,
    CAST(sum(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_1_SUM,
    CAST(avg(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_3_MEAN,
    CAST(sum(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_3_SUM,
    CAST(avg(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_4_MEAN,
    CAST(sum(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_4_SUM,
    CAST(avg(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_5_MEAN,
    CAST(sum(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_5_SUM,
    CAST(avg(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_C_MEAN,
    CAST(sum(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_C_SUM,
    CAST(avg(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_X_MEAN,
    CAST(sum(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_X_SUM,
    CAST(min(MONTHS_BALANCE) FILTER (WHERE sev >= 1) AS DOUBLE) AS MONTHS_FROM_DELIQUENCY,
    CAST(min(MONTHS_BALANCE) FILTER (WHERE sev >= 3) AS DOUBLE) AS MONTHS_FROM_DPD90,
    CAST(max(sev) AS DOUBLE) AS WORST_DELIQENCY_STATUS,
    CAST(avg(sev) AS DOUBLE) AS AVG_DELIQUENCY_STATUS,
    CAST(max(sev) FILTER (WHERE rn <= 1) AS DOUBLE) AS WORST_DELIQENCY_STATUS_1m,
    CAST(avg(sev) FILTER (WHERE rn <= 1) AS DOUBLE) AS AVG_DELIQUENCY_STATUS_1m,
    CAST(max(sev) FILTER (WHERE rn <= 3) AS DOUBLE) AS WORST_DELIQENCY_STATUS_3m,
    CAST(avg(sev) FILTER (WHERE rn <= 3) AS DOUBLE) AS AVG_DELIQUENCY_STATUS_3m,
    CAST(max(sev) FILTER (WHERE rn <= 6) AS DOUBLE) AS WORST_DELIQENCY_STATUS_6m,
    CAST(avg(sev) FILTER (WHERE rn <= 6) AS DOUBLE) AS AVG_DELIQUENCY_STATUS_6m
  FROM bb GROUP BY SK_ID_BUREAU
),
per_credit AS (
  SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, c.STATUS_0_MEAN, c.STATUS_0_SUM, c.STATUS_1_MEAN, c.STATUS_1_SUM, c.STATUS_3_MEAN, c.STATUS_3_SUM, c.STATUS_4_MEAN, c.STATUS_4_SUM, c.STATUS_5_MEAN, c.STATUS_5_SUM, c.STATUS_C_MEAN, c.STATUS_C_SUM, c.STATUS_X_MEAN, c.STATUS_X_SUM, c.MONTHS_FROM_DELIQUENCY, c.MONTHS_FROM_DPD90, c.WORST_DELIQENCY_STATUS, c.AVG_DELIQUENCY_STATUS, c.WORST_DELIQENCY_STATUS_1m, c.AVG_DELIQUENCY_STATUS_1m, c.WORST_DELIQENCY_STATUS_3m, c.AVG_DELIQUENCY_STATUS_3m, c.WORST_DELIQENCY_STATUS_6m, c.AVG_DELIQUENCY_STATUS_6m
  FROM bureau_raw b LEFT JOIN credit c USING (SK_ID_BUREAU)
),
bb_block AS (SELECT SK_ID_CURR, CAST(min(STATUS_0_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_0_MEAN_MIN", CAST(max(STATUS_0_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_0_MEAN_MAX", CAST(avg(STATUS_0_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_0_MEAN_MEAN", CAST(min(STATUS_0_SUM) AS DOUBLE) AS "BKI_BB_STATUS_0_SUM_MIN", CAST(max(STATUS_0_SUM) AS DOUBLE) AS "BKI_BB_STATUS_0_SUM_MAX", CAST(avg(STATUS_0_SUM) AS DOUBLE) AS "BKI_BB_STATUS_0_SUM_MEAN", CAST(min(STATUS_1_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_1_MEAN_MIN", CAST(max(STATUS_1_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_1_MEAN_MAX", CAST(avg(STATUS_1_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_1_MEAN_MEAN", CAST(min(STATUS_1_SUM) AS DOUBLE) AS "BKI_BB_STATUS_1_SUM_MIN", CAST(max(STATUS_1_SUM) AS DOUBLE) AS "BKI_BB_STATUS_1_SUM_MAX", CAST(avg(STATUS_1_SUM) AS DOUBLE) AS "BKI_BB_STATUS_1_SUM_MEAN", CAST(min(STATUS_3_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_3_MEAN_MIN", CAST(max(STATUS_3_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_3_MEAN_MAX", CAST(avg(STATUS_3_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_3_MEAN_MEAN", CAST(min(STATUS_3_SUM) AS DOUBLE) AS "BKI_BB_STATUS_3_SUM_MIN", CAST(max(STATUS_3_SUM) AS DOUBLE) AS "BKI_BB_STATUS_3_SUM_MAX", CAST(avg(STATUS_3_SUM) AS DOUBLE) AS "BKI_BB_STATUS_3_SUM_MEAN", CAST(min(STATUS_4_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_4_MEAN_MIN", CAST(max(STATUS_4_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_4_MEAN_MAX", CAST(avg(STATUS_4_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_4_MEAN_MEAN", CAST(min(STATUS_4_SUM) AS DOUBLE) AS "BKI_BB_STATUS_4_SUM_MIN", CAST(max(STATUS_4_SUM) AS DOUBLE) AS "BKI_BB_STATUS_4_SUM_MAX", CAST(avg(STATUS_4_SUM) AS DOUBLE) AS "BKI_BB_STATUS_4_SUM_MEAN", CAST(min(STATUS_5_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_5_MEAN_MIN", CAST(max(STATUS_5_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_5_MEAN_MAX", CAST(avg(STATUS_5_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_5_MEAN_MEAN", CAST(min(STATUS_5_SUM) AS DOUBLE) AS "BKI_BB_STATUS_5_SUM_MIN", CAST(max(STATUS_5_SUM) AS DOUBLE) AS "BKI_BB_STATUS_5_SUM_MAX", CAST(avg(STATUS_5_SUM) AS DOUBLE) AS "BKI_BB_STATUS_5_SUM_MEAN", CAST(min(STATUS_C_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_C_MEAN_MIN", CAST(max(STATUS_C_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_C_MEAN_MAX", CAST(avg(STATUS_C_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_C_MEAN_MEAN", CAST(min(STATUS_C_SUM) AS DOUBLE) AS "BKI_BB_STATUS_C_SUM_MIN", CAST(max(STATUS_C_SUM) AS DOUBLE) AS "BKI_BB_STATUS_C_SUM_MAX", CAST(avg(STATUS_C_SUM) AS DOUBLE) AS "BKI_BB_STATUS_C_SUM_MEAN", CAST(min(STATUS_X_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_X_MEAN_MIN", CAST(max(STATUS_X_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_X_MEAN_MAX", CAST(avg(STATUS_X_MEAN) AS DOUBLE) AS "BKI_BB_STATUS_X_MEAN_MEAN", CAST(min(STATUS_X_SUM) AS DOUBLE) AS "BKI_BB_STATUS_X_SUM_MIN", CAST(max(STATUS_X_SUM) AS DOUBLE) AS "BKI_BB_STATUS_X_SUM_MAX", CAST(avg(STATUS_X_SUM) AS DOUBLE) AS "BKI_BB_STATUS_X_SUM_MEAN", CAST(min(MONTHS_FROM_DELIQUENCY) AS DOUBLE) AS "BKI_BB_MONTHS_FROM_DELIQUENCY_MIN", CAST(max(MONTHS_FROM_DELIQUENCY) AS DOUBLE) AS "BKI_BB_MONTHS_FROM_DELIQUENCY_MAX", CAST(avg(MONTHS_FROM_DELIQUENCY) AS DOUBLE) AS "BKI_BB_MONTHS_FROM_DELIQUENCY_MEAN", CAST(min(MONTHS_FROM_DPD90) AS DOUBLE) AS "BKI_BB_MONTHS_FROM_DPD90+_MIN", CAST(max(MONTHS_FROM_DPD90) AS DOUBLE) AS "BKI_BB_MONTHS_FROM_DPD90+_MAX", CAST(avg(MONTHS_FROM_DPD90) AS DOUBLE) AS "BKI_BB_MONTHS_FROM_DPD90+_MEAN", CAST(min(WORST_DELIQENCY_STATUS) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_MIN", CAST(max(WORST_DELIQENCY_STATUS) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_MAX", CAST(avg(WORST_DELIQENCY_STATUS) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_MEAN", CAST(min(AVG_DELIQUENCY_STATUS) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_MIN", CAST(max(AVG_DELIQUENCY_STATUS) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_MAX", CAST(avg(AVG_DELIQUENCY_STATUS) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_MEAN", CAST(min(WORST_DELIQENCY_STATUS_1m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_1m_MIN", CAST(max(WORST_DELIQENCY_STATUS_1m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_1m_MAX", CAST(avg(WORST_DELIQENCY_STATUS_1m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_1m_MEAN", CAST(min(AVG_DELIQUENCY_STATUS_1m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_1m_MIN", CAST(max(AVG_DELIQUENCY_STATUS_1m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_1m_MAX", CAST(avg(AVG_DELIQUENCY_STATUS_1m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_1m_MEAN", CAST(min(WORST_DELIQENCY_STATUS_3m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_3m_MIN", CAST(max(WORST_DELIQENCY_STATUS_3m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_3m_MAX", CAST(avg(WORST_DELIQENCY_STATUS_3m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_3m_MEAN", CAST(min(AVG_DELIQUENCY_STATUS_3m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_3m_MIN", CAST(max(AVG_DELIQUENCY_STATUS_3m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_3m_MAX", CAST(avg(AVG_DELIQUENCY_STATUS_3m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_3m_MEAN", CAST(min(WORST_DELIQENCY_STATUS_6m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_6m_MIN", CAST(max(WORST_DELIQENCY_STATUS_6m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_6m_MAX", CAST(avg(WORST_DELIQENCY_STATUS_6m) AS DOUBLE) AS "BKI_BB_WORST_DELIQENCY_STATUS_6m_MEAN", CAST(min(AVG_DELIQUENCY_STATUS_6m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_6m_MIN", CAST(max(AVG_DELIQUENCY_STATUS_6m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_6m_MAX", CAST(avg(AVG_DELIQUENCY_STATUS_6m) AS DOUBLE) AS "BKI_BB_AVG_DELIQUENCY_STATUS_6m_MEAN" FROM per_credit GROUP BY SK_ID_CURR),
w AS (SELECT a.SK_ID_CURR, k."BKI_BB_STATUS_0_MEAN_MIN", k."BKI_BB_STATUS_0_MEAN_MAX", k."BKI_BB_STATUS_0_MEAN_MEAN", k."BKI_BB_STATUS_0_SUM_MIN", k."BKI_BB_STATUS_0_SUM_MAX", k."BKI_BB_STATUS_0_SUM_MEAN", k."BKI_BB_STATUS_1_MEAN_MIN", k."BKI_BB_STATUS_1_MEAN_MAX", k."BKI_BB_STATUS_1_MEAN_MEAN", k."BKI_BB_STATUS_1_SUM_MIN", k."BKI_BB_STATUS_1_SUM_MAX", k."BKI_BB_STATUS_1_SUM_MEAN", k."BKI_BB_STATUS_3_MEAN_MIN", k."BKI_BB_STATUS_3_MEAN_MAX", k."BKI_BB_STATUS_3_MEAN_MEAN", k."BKI_BB_STATUS_3_SUM_MIN", k."BKI_BB_STATUS_3_SUM_MAX", k."BKI_BB_STATUS_3_SUM_MEAN", k."BKI_BB_STATUS_4_MEAN_MIN", k."BKI_BB_STATUS_4_MEAN_MAX", k."BKI_BB_STATUS_4_MEAN_MEAN", k."BKI_BB_STATUS_4_SUM_MIN", k."BKI_BB_STATUS_4_SUM_MAX", k."BKI_BB_STATUS_4_SUM_MEAN", k."BKI_BB_STATUS_5_MEAN_MIN", k."BKI_BB_STATUS_5_MEAN_MAX", k."BKI_BB_STATUS_5_MEAN_MEAN", k."BKI_BB_STATUS_5_SUM_MIN", k."BKI_BB_STATUS_5_SUM_MAX", k."BKI_BB_STATUS_5_SUM_MEAN", k."BKI_BB_STATUS_C_MEAN_MIN", k."BKI_BB_STATUS_C_MEAN_MAX", k."BKI_BB_STATUS_C_MEAN_MEAN", k."BKI_BB_STATUS_C_SUM_MIN", k."BKI_BB_STATUS_C_SUM_MAX", k."BKI_BB_STATUS_C_SUM_MEAN", k."BKI_BB_STATUS_X_MEAN_MIN", k."BKI_BB_STATUS_X_MEAN_MAX", k."BKI_BB_STATUS_X_MEAN_MEAN", k."BKI_BB_STATUS_X_SUM_MIN", k."BKI_BB_STATUS_X_SUM_MAX", k."BKI_BB_STATUS_X_SUM_MEAN", k."BKI_BB_MONTHS_FROM_DELIQUENCY_MIN", k."BKI_BB_MONTHS_FROM_DELIQUENCY_MAX", k."BKI_BB_MONTHS_FROM_DELIQUENCY_MEAN", k."BKI_BB_MONTHS_FROM_DPD90+_MIN", k."BKI_BB_MONTHS_FROM_DPD90+_MAX", k."BKI_BB_MONTHS_FROM_DPD90+_MEAN", k."BKI_BB_WORST_DELIQENCY_STATUS_MIN", k."BKI_BB_WORST_DELIQENCY_STATUS_MAX", k."BKI_BB_WORST_DELIQENCY_STATUS_MEAN", k."BKI_BB_AVG_DELIQUENCY_STATUS_MIN", k."BKI_BB_AVG_DELIQUENCY_STATUS_MAX", k."BKI_BB_AVG_DELIQUENCY_STATUS_MEAN", k."BKI_BB_WORST_DELIQENCY_STATUS_1m_MIN", k."BKI_BB_WORST_DELIQENCY_STATUS_1m_MAX", k."BKI_BB_WORST_DELIQENCY_STATUS_1m_MEAN", k."BKI_BB_AVG_DELIQUENCY_STATUS_1m_MIN", k."BKI_BB_AVG_DELIQUENCY_STATUS_1m_MAX", k."BKI_BB_AVG_DELIQUENCY_STATUS_1m_MEAN", k."BKI_BB_WORST_DELIQENCY_STATUS_3m_MIN", k."BKI_BB_WORST_DELIQENCY_STATUS_3m_MAX", k."BKI_BB_WORST_DELIQENCY_STATUS_3m_MEAN", k."BKI_BB_AVG_DELIQUENCY_STATUS_3m_MIN", k."BKI_BB_AVG_DELIQUENCY_STATUS_3m_MAX", k."BKI_BB_AVG_DELIQUENCY_STATUS_3m_MEAN", k."BKI_BB_WORST_DELIQENCY_STATUS_6m_MIN", k."BKI_BB_WORST_DELIQENCY_STATUS_6m_MAX", k."BKI_BB_WORST_DELIQENCY_STATUS_6m_MEAN", k."BKI_BB_AVG_DELIQUENCY_STATUS_6m_MIN", k."BKI_BB_AVG_DELIQUENCY_STATUS_6m_MAX", k."BKI_BB_AVG_DELIQUENCY_STATUS_6m_MEAN" FROM apps_raw a LEFT JOIN bb_block k USING (SK_ID_CURR))
SELECT SK_ID_CURR, unnest([{'FEATURE': 'BKI_BB_STATUS_0_MEAN_MIN', 'VALUE': CAST("BKI_BB_STATUS_0_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_0_MEAN_MAX', 'VALUE': CAST("BKI_BB_STATUS_0_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_0_MEAN_MEAN', 'VALUE': CAST("BKI_BB_STATUS_0_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_0_SUM_MIN', 'VALUE': CAST("BKI_BB_STATUS_0_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_0_SUM_MAX', 'VALUE': CAST("BKI_BB_STATUS_0_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_0_SUM_MEAN', 'VALUE': CAST("BKI_BB_STATUS_0_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_1_MEAN_MIN', 'VALUE': CAST("BKI_BB_STATUS_1_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_1_MEAN_MAX', 'VALUE': CAST("BKI_BB_STATUS_1_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_1_MEAN_MEAN', 'VALUE': CAST("BKI_BB_STATUS_1_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_1_SUM_MIN', 'VALUE': CAST("BKI_BB_STATUS_1_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_1_SUM_MAX', 'VALUE': CAST("BKI_BB_STATUS_1_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_1_SUM_MEAN', 'VALUE': CAST("BKI_BB_STATUS_1_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_3_MEAN_MIN', 'VALUE': CAST("BKI_BB_STATUS_3_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_3_MEAN_MAX', 'VALUE': CAST("BKI_BB_STATUS_3_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_3_MEAN_MEAN', 'VALUE': CAST("BKI_BB_STATUS_3_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_3_SUM_MIN', 'VALUE': CAST("BKI_BB_STATUS_3_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_3_SUM_MAX', 'VALUE': CAST("BKI_BB_STATUS_3_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_3_SUM_MEAN', 'VALUE': CAST("BKI_BB_STATUS_3_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_4_MEAN_MIN', 'VALUE': CAST("BKI_BB_STATUS_4_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_4_MEAN_MAX', 'VALUE': CAST("BKI_BB_STATUS_4_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_4_MEAN_MEAN', 'VALUE': CAST("BKI_BB_STATUS_4_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_4_SUM_MIN', 'VALUE': CAST("BKI_BB_STATUS_4_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_4_SUM_MAX', 'VALUE': CAST("BKI_BB_STATUS_4_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_4_SUM_MEAN', 'VALUE': CAST("BKI_BB_STATUS_4_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_5_MEAN_MIN', 'VALUE': CAST("BKI_BB_STATUS_5_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_5_MEAN_MAX', 'VALUE': CAST("BKI_BB_STATUS_5_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_5_MEAN_MEAN', 'VALUE': CAST("BKI_BB_STATUS_5_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_5_SUM_MIN', 'VALUE': CAST("BKI_BB_STATUS_5_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_5_SUM_MAX', 'VALUE': CAST("BKI_BB_STATUS_5_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_5_SUM_MEAN', 'VALUE': CAST("BKI_BB_STATUS_5_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_C_MEAN_MIN', 'VALUE': CAST("BKI_BB_STATUS_C_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_C_MEAN_MAX', 'VALUE': CAST("BKI_BB_STATUS_C_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_C_MEAN_MEAN', 'VALUE': CAST("BKI_BB_STATUS_C_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_C_SUM_MIN', 'VALUE': CAST("BKI_BB_STATUS_C_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_C_SUM_MAX', 'VALUE': CAST("BKI_BB_STATUS_C_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_C_SUM_MEAN', 'VALUE': CAST("BKI_BB_STATUS_C_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_X_MEAN_MIN', 'VALUE': CAST("BKI_BB_STATUS_X_MEAN_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_X_MEAN_MAX', 'VALUE': CAST("BKI_BB_STATUS_X_MEAN_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_X_MEAN_MEAN', 'VALUE': CAST("BKI_BB_STATUS_X_MEAN_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_X_SUM_MIN', 'VALUE': CAST("BKI_BB_STATUS_X_SUM_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_X_SUM_MAX', 'VALUE': CAST("BKI_BB_STATUS_X_SUM_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_STATUS_X_SUM_MEAN', 'VALUE': CAST("BKI_BB_STATUS_X_SUM_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_MONTHS_FROM_DELIQUENCY_MIN', 'VALUE': CAST("BKI_BB_MONTHS_FROM_DELIQUENCY_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_MONTHS_FROM_DELIQUENCY_MAX', 'VALUE': CAST("BKI_BB_MONTHS_FROM_DELIQUENCY_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_MONTHS_FROM_DELIQUENCY_MEAN', 'VALUE': CAST("BKI_BB_MONTHS_FROM_DELIQUENCY_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_MONTHS_FROM_DPD90+_MIN', 'VALUE': CAST("BKI_BB_MONTHS_FROM_DPD90+_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_MONTHS_FROM_DPD90+_MAX', 'VALUE': CAST("BKI_BB_MONTHS_FROM_DPD90+_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_MONTHS_FROM_DPD90+_MEAN', 'VALUE': CAST("BKI_BB_MONTHS_FROM_DPD90+_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_MIN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_MAX', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_MEAN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_MIN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_MAX', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_MEAN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_1m_MIN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_1m_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_1m_MAX', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_1m_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_1m_MEAN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_1m_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_1m_MIN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_1m_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_1m_MAX', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_1m_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_1m_MEAN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_1m_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_3m_MIN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_3m_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_3m_MAX', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_3m_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_3m_MEAN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_3m_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_3m_MIN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_3m_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_3m_MAX', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_3m_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_3m_MEAN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_3m_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_6m_MIN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_6m_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_6m_MAX', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_6m_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_WORST_DELIQENCY_STATUS_6m_MEAN', 'VALUE': CAST("BKI_BB_WORST_DELIQENCY_STATUS_6m_MEAN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_6m_MIN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_6m_MIN" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_6m_MAX', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_6m_MAX" AS DOUBLE)}, {'FEATURE': 'BKI_BB_AVG_DELIQUENCY_STATUS_6m_MEAN', 'VALUE': CAST("BKI_BB_AVG_DELIQUENCY_STATUS_6m_MEAN" AS DOUBLE)}], recursive := true) FROM w
