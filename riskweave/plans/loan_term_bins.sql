-- Whole-number loan term of each training application.
SELECT SK_ID_CURR, CRED_TERM, CAST(floor(CRED_TERM) AS BIGINT) AS CRED_TERM_BIN
FROM (
  SELECT SK_ID_CURR,
    CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE)
      / nullif(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END + 1, 0) AS CRED_TERM
  FROM application_train WHERE SK_ID_CURR IS NOT NULL
)
