-- Rows read, rejected for a null key, and kept, per source table.
SELECT 'application_train' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count_if(SK_ID_CURR IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) - count_if(SK_ID_CURR IS NULL) AS BIGINT) AS rows_kept FROM application_train
UNION ALL
SELECT 'application_test' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count_if(SK_ID_CURR IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) - count_if(SK_ID_CURR IS NULL) AS BIGINT) AS rows_kept FROM application_test
UNION ALL
SELECT 'train_markup' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count_if(SK_ID_CURR IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) - count_if(SK_ID_CURR IS NULL) AS BIGINT) AS rows_kept FROM train_markup
UNION ALL
SELECT 'previous_application' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count_if(SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) - count_if(SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL) AS BIGINT) AS rows_kept FROM previous_application
UNION ALL
SELECT 'bureau' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count_if(SK_ID_BUREAU IS NULL OR SK_ID_CURR IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) - count_if(SK_ID_BUREAU IS NULL OR SK_ID_CURR IS NULL) AS BIGINT) AS rows_kept FROM bureau
UNION ALL
SELECT 'bureau_balance' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count_if(SK_ID_BUREAU IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) - count_if(SK_ID_BUREAU IS NULL) AS BIGINT) AS rows_kept FROM bureau_balance
UNION ALL
SELECT 'installments_payments' AS "table", CAST(count(*) AS BIGINT) AS rows_read, CAST(count_if(SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL) AS BIGINT) AS rows_rejected, CAST(count(*) - count_if(SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL) AS BIGINT) AS rows_kept FROM installments_payments
