-- Bureau credits with negative outstanding debt raised to 0.
WITH bureau_raw AS (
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
)
SELECT * FROM bureau_clean
