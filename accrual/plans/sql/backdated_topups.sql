-- Deferrable transactions stored after some schedule months had begun, by
-- listing every schedule month and counting those on or before the stored day.
WITH d AS (
    SELECT *, 12 * registration_years AS n, CAST(round(amount_excl_vat * 100) AS HUGEINT) AS cents
    FROM billing_txns
    WHERE sync_status = 'posted'
      AND transaction_type IN ('Registration', 'Renewal', 'Auto Renewal', 'Transfer Fee')
      AND registration_years > 0
), months AS (
    SELECT d.id, CAST(date_trunc('month', d.top_up_date) + to_months(CAST(i AS INTEGER)) AS DATE) AS m
    FROM d, range(1, d.n + 1) AS r(i)
), late AS (
    SELECT months.id, count(*) AS late_months FROM months JOIN d ON d.id = months.id
    WHERE months.m <= CAST(d.created_at AS DATE) GROUP BY months.id
)
SELECT d.id, d.source_ref, d.registrar_id, d.top_up_date, d.created_at,
       CAST(date_diff('day', CAST(d.top_up_date AS DATE), CAST(d.created_at AS DATE)) AS INTEGER) AS days_late,
       CAST(late.late_months AS INTEGER) AS late_months,
       CAST(CAST(late.late_months * (sign(cents) * ((2 * abs(cents) + n) // (2 * n))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(28, 2)) AS late_amount
FROM d JOIN late ON late.id = d.id
