-- Brier score of the stand-in score per sample tag.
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
),
agg AS (SELECT SAMPLE, count(*) AS n, avg((PD - TARGET) * (PD - TARGET)) AS brier FROM tagged GROUP BY SAMPLE)
SELECT d.SAMPLE, CAST(coalesce(n, 0) AS BIGINT) AS n, brier FROM (VALUES ('ALL'), ('TRAIN'), ('OOS')) d(SAMPLE) LEFT JOIN agg USING (SAMPLE)
