-- Per bureau credit: status frequencies, oldest delinquency, worst and mean severity overall and lately.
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
bb AS (
  SELECT *,
    CASE STATUS WHEN 'X' THEN -1 WHEN 'C' THEN 0 WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2
                WHEN '3' THEN 3 WHEN '4' THEN 4 WHEN '5' THEN 5 END AS sev,
    row_number() OVER (PARTITION BY SK_ID_BUREAU ORDER BY MONTHS_BALANCE DESC, STATUS) AS rn
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL
),
credit AS (
  SELECT SK_ID_BUREAU,
    CAST(avg(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_0_MEAN,
    CAST(sum(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_0_SUM,
    CAST(avg(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_1_MEAN,
    CAST(sum(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_1_SUM,
    CAST(avg(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_3_MEAN,
    CAST(sum(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_3_SUM,
    CAST(avg(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_4_MEAN,
    CAST(sum(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_4_SUM,
    CAST(avg(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_5_MEAN,
    CAST(sum(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_5_SUM,
    CAST(avg(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_C_MEAN,
    CAST(sum(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_C_SUM,
    CAST(avg(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_X_MEAN,
    CAST(sum(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) AS DOUBLE) AS STATUS_X_SUM,
    CAST(min(MONTHS_BALANCE) FILTER (WHERE sev >= 1) AS DOUBLE) AS MONTHS_FROM_DELIQUENCY,
    CAST(min(MONTHS_BALANCE) FILTER (WHERE sev >= 3) AS DOUBLE) AS MONTHS_FROM_DPD90,
    CAST(max(sev) AS DOUBLE) AS WORST_DELIQENCY_STATUS,
    CAST(avg(sev) AS DOUBLE) AS AVG_DELIQUENCY_STATUS,
    CAST(max(sev) FILTER (WHERE rn <= 1) AS DOUBLE) AS WORST_DELIQENCY_STATUS_1m,
    CAST(avg(sev) FILTER (WHERE rn <= 1) AS DOUBLE) AS AVG_DELIQUENCY_STATUS_1m,
    CAST(max(sev) FILTER (WHERE rn <= 3) AS DOUBLE) AS WORST_DELIQENCY_STATUS_3m,
    CAST(avg(sev) FILTER (WHERE rn <= 3) AS DOUBLE) AS AVG_DELIQUENCY_STATUS_3m,
    CAST(max(sev) FILTER (WHERE rn <= 6) AS DOUBLE) AS WORST_DELIQENCY_STATUS_6m,
    CAST(avg(sev) FILTER (WHERE rn <= 6) AS DOUBLE) AS AVG_DELIQUENCY_STATUS_6m
  FROM bb GROUP BY SK_ID_BUREAU
),
per_credit AS (
  SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, c.STATUS_0_MEAN, c.STATUS_0_SUM, c.STATUS_1_MEAN, c.STATUS_1_SUM, c.STATUS_3_MEAN, c.STATUS_3_SUM, c.STATUS_4_MEAN, c.STATUS_4_SUM, c.STATUS_5_MEAN, c.STATUS_5_SUM, c.STATUS_C_MEAN, c.STATUS_C_SUM, c.STATUS_X_MEAN, c.STATUS_X_SUM, c.MONTHS_FROM_DELIQUENCY, c.MONTHS_FROM_DPD90, c.WORST_DELIQENCY_STATUS, c.AVG_DELIQUENCY_STATUS, c.WORST_DELIQENCY_STATUS_1m, c.AVG_DELIQUENCY_STATUS_1m, c.WORST_DELIQENCY_STATUS_3m, c.AVG_DELIQUENCY_STATUS_3m, c.WORST_DELIQENCY_STATUS_6m, c.AVG_DELIQUENCY_STATUS_6m
  FROM bureau_raw b LEFT JOIN credit c USING (SK_ID_BUREAU)
)
SELECT * FROM per_credit
