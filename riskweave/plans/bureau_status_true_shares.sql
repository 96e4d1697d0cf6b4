-- Plain share of each credit status among an applicant's bureau credits.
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
c AS (
  SELECT SK_ID_CURR, count_if(CREDIT_ACTIVE = 'Active') AS "Active", count_if(CREDIT_ACTIVE = 'Bad debt') AS "Bad debt", count_if(CREDIT_ACTIVE = 'Closed') AS "Closed", count_if(CREDIT_ACTIVE = 'Sold') AS "Sold"
  FROM bureau_raw GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR, "Active" / nullif("Active" + "Bad debt" + "Closed" + "Sold", 0) AS "BKI_CRED_Active_SHARE", "Bad debt" / nullif("Active" + "Bad debt" + "Closed" + "Sold", 0) AS "BKI_CRED_Bad_debt_SHARE", "Closed" / nullif("Active" + "Bad debt" + "Closed" + "Sold", 0) AS "BKI_CRED_Closed_SHARE", "Sold" / nullif("Active" + "Bad debt" + "Closed" + "Sold", 0) AS "BKI_CRED_Sold_SHARE"
FROM c
