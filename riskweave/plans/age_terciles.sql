-- Age terciles over all training applications: right-closed bins, edges interpolated linearly.
WITH t AS (SELECT SK_ID_CURR, DAYS_BIRTH FROM application_train WHERE SK_ID_CURR IS NOT NULL),
e AS (SELECT quantile_cont(CAST(DAYS_BIRTH AS DOUBLE), [1/3, 2/3]) AS q FROM t)
SELECT SK_ID_CURR, DAYS_BIRTH,
  CASE WHEN DAYS_BIRTH IS NULL THEN NULL WHEN DAYS_BIRTH <= q[1] THEN 'SENIOR' WHEN DAYS_BIRTH <= q[2] THEN 'ADULT' ELSE 'YOUNG ADULT' END AS DAYS_BIRTH_BIN
FROM t, e
