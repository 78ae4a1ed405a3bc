-- Monthly schedule rows of every deferrable transaction. The monthly amount is
-- the net in cents divided by the months, rounded half up away from zero.
WITH d AS (
    SELECT *, 12 * registration_years AS n, CAST(round(amount_excl_vat * 100) AS HUGEINT) AS cents
    FROM billing_txns
    WHERE sync_status = 'posted'
      AND transaction_type IN ('Registration', 'Renewal', 'Auto Renewal', 'Transfer Fee')
      AND registration_years > 0
)
SELECT d.id AS transaction_id,
       CAST(date_trunc('month', d.top_up_date) + to_months(CAST(i AS INTEGER)) AS DATE) AS recognition_month,
       registrar_id, domain_name, package_name, transaction_type,
       amount_excl_vat AS total_amount,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS monthly_amount,
       CAST(n AS INTEGER) AS total_months, false AS is_recognized,
       CAST(NULL AS TIMESTAMP) AS recognized_at
FROM d, range(1, d.n + 1) AS r(i)
