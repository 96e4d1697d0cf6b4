-- Reliability table of the stand-in score on OOS rows: five right-closed equal-width bins.
WITH scored AS (
  SELECT a.SK_ID_CURR, a.TARGET, m.SAMPLE, a.DAYS_BIRTH, a.AMT_CREDIT, a.AMT_ANNUITY,
    (1 - coalesce(CASE WHEN isnan(a.EXT_SOURCE_2) THEN NULL ELSE a.EXT_SOURCE_2 END, 0.5))
      * (1 - coalesce(CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END, 0.5)) AS PD
  FROM application_train a
  LEFT JOIN (SELECT SK_ID_CURR, SAMPLE FROM train_markup WHERE SK_ID_CURR IS NOT NULL) m USING (SK_ID_CURR)
  WHERE a.SK_ID_CURR IS NOT NULL
),
tagged AS (
  SELECT 'ALL' AS SAMPLE, * EXCLUDE (SAMPLE) FROM scored
  UNION ALL BY NAME
  SELECT * FROM scored WHERE SAMPLE IN ('TRAIN', 'OOS')
)
SELECT CAST(CASE WHEN PD <= 0.2 THEN 0 WHEN PD <= 0.4 THEN 1 WHEN PD <= 0.6 THEN 2 WHEN PD <= 0.8 THEN 3 ELSE 4 END AS INTEGER) AS bin,
  CAST(count(*) AS BIGINT) AS n, avg(PD) AS mean_score, avg(CAST(TARGET AS DOUBLE)) AS fraction_positive
FROM scored WHERE SAMPLE = 'OOS' GROUP BY 1
