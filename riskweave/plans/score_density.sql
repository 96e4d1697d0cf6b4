-- OOS histogram of the stand-in score per class, 20 bins, each class scaled to unit area.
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
oos AS (SELECT TARGET, CAST(least(greatest(floor(PD * 20), 0), 19) AS INTEGER) AS bin FROM scored WHERE SAMPLE = 'OOS' AND TARGET IS NOT NULL),
classes AS (SELECT TARGET, count(*) AS total FROM oos GROUP BY TARGET),
grid AS (SELECT c.TARGET, c.total, CAST(b.bin AS INTEGER) AS bin FROM classes c, range(20) b(bin)),
counts AS (SELECT TARGET, bin, count(*) AS n FROM oos GROUP BY TARGET, bin)
SELECT CAST(g.TARGET AS BIGINT) AS TARGET, g.bin, g.bin / 20.0 AS bin_lower, (g.bin + 1) / 20.0 AS bin_upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / (g.total * 0.05) AS density
FROM grid g LEFT JOIN counts c USING (TARGET, bin)
