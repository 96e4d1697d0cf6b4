-- Seven affordability features per application; DTI uses the raw active debt, clipped after summing.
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
apps AS (
  SELECT * REPLACE (
    CASE WHEN CODE_GENDER = 'XNA' THEN 'M' ELSE CODE_GENDER END AS CODE_GENDER,
    nullif(ORGANIZATION_TYPE, 'XNA') AS ORGANIZATION_TYPE,
    CASE WHEN NAME_INCOME_TYPE = 'Maternity leave' THEN 'Working' ELSE NAME_INCOME_TYPE END AS NAME_INCOME_TYPE,
    CASE WHEN NAME_FAMILY_STATUS = 'Unknown' THEN 'Married' ELSE NAME_FAMILY_STATUS END AS NAME_FAMILY_STATUS,
    nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
    nullif(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE
  ) FROM apps_raw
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
debt AS (
  SELECT SK_ID_CURR, sum(AMT_CREDIT_SUM_DEBT) AS ACTIVE_DEBT
  FROM bureau_raw WHERE CREDIT_ACTIVE = 'Active' GROUP BY SK_ID_CURR
)
SELECT a.SK_ID_CURR,
  CAST(AMT_ANNUITY / nullif(AMT_INCOME_TOTAL + 1, 0) AS DOUBLE) AS AMT_ANNUITY_to_AMT_INCOME_TOTAL,
  CAST(AMT_CREDIT / nullif(AMT_INCOME_TOTAL + 1, 0) AS DOUBLE) AS AMT_CREDIT_to_AMT_INCOME_TOTAL,
  CAST(AMT_CREDIT / nullif(AMT_ANNUITY + 1, 0) AS DOUBLE) AS CRED_TERM,
  CAST(AMT_CREDIT - AMT_GOODS_PRICE AS DOUBLE) AS AMT_CREDIT_diff_AMT_GOODS_PRICE,
  CAST(DAYS_EMPLOYED / nullif(DAYS_BIRTH + 1, 0) AS DOUBLE) AS DAYS_EMPLOYED_to_DAYS_BIRTH,
  CAST(AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS, 0) AS DOUBLE) AS AMT_INCOME_TOTAL_to_CNT_FAM_MEMBERS,
  CAST((coalesce(CASE WHEN d.ACTIVE_DEBT < 0 THEN 0.0 ELSE d.ACTIVE_DEBT END, 0.0) + AMT_CREDIT)
       / nullif(AMT_INCOME_TOTAL, 0) AS DOUBLE) AS DTI
FROM apps a LEFT JOIN debt d USING (SK_ID_CURR)
