-- Cleaned train and test applications: six value rules, NaN as NULL.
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
)
SELECT * FROM apps
