-- Earlier applications with the 365243 due-date sentinel nulled.
WITH prev AS (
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
)
SELECT * FROM prev
