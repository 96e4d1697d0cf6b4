-- For every contract type and instalment number, look at each loan of the type on its own.
WITH rows_late AS (
    SELECT p.NAME_CONTRACT_TYPE, p.SK_ID_PREV, i.NUM_INSTALMENT_NUMBER AS number,
           COALESCE(i.DAYS_ENTRY_PAYMENT - i.DAYS_INSTALMENT, 0) >= 30 AS late
    FROM previous_application p JOIN installments_payments i ON i.SK_ID_PREV = p.SK_ID_PREV
), loans AS (
    SELECT NAME_CONTRACT_TYPE, SK_ID_PREV, MAX(number) AS last_number, MIN(CASE WHEN late THEN number END) AS first_late
    FROM rows_late GROUP BY 1, 2
), numbers AS (
    SELECT DISTINCT NAME_CONTRACT_TYPE, number FROM rows_late
)
SELECT n.NAME_CONTRACT_TYPE, n.number AS NUM_INSTALMENT_NUMBER, COUNT(*) AS n_loans,
       COUNT(*) FILTER (WHERE l.first_late <= n.number) AS n_late,
       COUNT(*) FILTER (WHERE l.first_late <= n.number) / COUNT(*) AS late_share
FROM numbers n JOIN loans l
  ON l.NAME_CONTRACT_TYPE IS NOT DISTINCT FROM n.NAME_CONTRACT_TYPE AND l.last_number >= n.number
GROUP BY 1, 2
