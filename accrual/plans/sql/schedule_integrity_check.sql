-- Transactions whose stored schedule disagrees with their term and net.
WITH expected AS (
    SELECT id AS transaction_id, 12 * registration_years AS expected_months
    FROM billing_txns
    WHERE sync_status = 'posted'
      AND transaction_type IN ('Registration', 'Renewal', 'Auto Renewal', 'Transfer Fee')
      AND registration_years > 0
), stored AS (
    SELECT transaction_id, count(*) AS schedule_rows, count(DISTINCT recognition_month) AS distinct_months,
           sum(monthly_amount) AS scheduled_total
    FROM revenue_schedules GROUP BY transaction_id
), both_ AS (
    SELECT coalesce(e.transaction_id, s.transaction_id) AS transaction_id,
           CAST(e.expected_months AS INTEGER) AS expected_months,
           coalesce(s.schedule_rows, 0) AS schedule_rows,
           coalesce(s.distinct_months, 0) AS distinct_months,
           CAST(s.scheduled_total AS DECIMAL(28, 2)) AS scheduled_total,
           t.amount_excl_vat AS net_amount,
           s.transaction_id IS NOT NULL AS has_rows
    FROM expected e FULL JOIN stored s ON e.transaction_id = s.transaction_id
    LEFT JOIN billing_txns t ON t.id = coalesce(e.transaction_id, s.transaction_id)
), issues AS (
    SELECT *, list_filter([
        CASE WHEN expected_months IS NOT NULL AND NOT has_rows THEN 'missing' END,
        CASE WHEN expected_months IS NULL AND has_rows THEN 'orphan' END,
        CASE WHEN schedule_rows > distinct_months THEN 'duplicate_month' END,
        CASE WHEN expected_months IS NOT NULL AND expected_months <> distinct_months THEN 'count' END,
        CASE WHEN expected_months IS NOT NULL AND scheduled_total IS NOT NULL
              AND abs(scheduled_total - net_amount) * 1000 > 5 * expected_months THEN 'total' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM both_
)
SELECT transaction_id, expected_months, schedule_rows, distinct_months, scheduled_total, net_amount, issues
FROM issues WHERE len(issues) > 0
