-- Precision-recall points of the stand-in score: one per sample tag and distinct score.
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
steps AS (
  SELECT SAMPLE, PD, count_if(TARGET = 1) AS pos, count_if(TARGET <> 1) AS neg
  FROM tagged WHERE TARGET IS NOT NULL GROUP BY SAMPLE, PD
),
cum AS (
  SELECT *,
    coalesce(sum(pos) OVER (PARTITION BY SAMPLE ORDER BY PD ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
    coalesce(sum(neg) OVER (PARTITION BY SAMPLE ORDER BY PD ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
    sum(pos) OVER (PARTITION BY SAMPLE) AS P,
    sum(neg) OVER (PARTITION BY SAMPLE) AS N
  FROM steps
)
SELECT SAMPLE, CAST(PD AS DOUBLE) AS threshold,
  CAST(P - pos_below AS DOUBLE) / ((P - pos_below) + (N - neg_below)) AS precision,
  CAST(P - pos_below AS DOUBLE) / P AS recall
FROM cum WHERE P > 0
