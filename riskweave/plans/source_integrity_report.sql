WITH applications AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), children AS (
    SELECT 'train_markup' AS child, 'application_train' AS parent, 'SK_ID_CURR' AS key_column, SK_ID_CURR AS k FROM train_markup
    UNION ALL SELECT 'previous_application', 'applications', 'SK_ID_CURR', SK_ID_CURR FROM previous_application
    UNION ALL SELECT 'bureau', 'applications', 'SK_ID_CURR', SK_ID_CURR FROM bureau
    UNION ALL SELECT 'installments_payments', 'applications', 'SK_ID_CURR', SK_ID_CURR FROM installments_payments
    UNION ALL SELECT 'installments_payments', 'previous_application', 'SK_ID_PREV', SK_ID_PREV FROM installments_payments
    UNION ALL SELECT 'bureau_balance', 'bureau', 'SK_ID_BUREAU', SK_ID_BUREAU FROM bureau_balance
), parents AS (
    SELECT 'application_train' AS parent, SK_ID_CURR AS k FROM application_train
    UNION SELECT 'applications', SK_ID_CURR FROM applications
    UNION SELECT 'previous_application', SK_ID_PREV FROM previous_application
    UNION SELECT 'bureau', SK_ID_BUREAU FROM bureau
), judged AS (
    SELECT c.*, p.k IS NULL AS orphan FROM children c LEFT JOIN parents p ON p.parent = c.parent AND p.k = c.k
), links AS (
    SELECT child, parent, key_column, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE orphan) AS orphan_rows,
           COUNT(DISTINCT CASE WHEN orphan THEN k END) AS orphan_keys
    FROM judged GROUP BY 1, 2, 3
)
SELECT l.*, (
    SELECT COUNT(*) FROM parents p
    WHERE p.parent = l.parent
      AND NOT EXISTS (SELECT 1 FROM children c WHERE c.child = l.child AND c.parent = l.parent AND c.k = p.k)
) AS childless_parents
FROM links l
