-- VAT of posted top-ups per month; the rate is rounded half up in integer
-- hundredths of a percent.
WITH sums AS (
    SELECT date_trunc('month', top_up_date) AS m, count(*) AS txn_count,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS gross,
           CAST(sum(coalesce(vat_amount, 0)) AS DECIMAL(28, 2)) AS vat,
           CAST(sum(amount_excl_vat) AS DECIMAL(28, 2)) AS net
    FROM billing_txns WHERE sync_status = 'posted' GROUP BY 1
), cents AS (
    SELECT *, CAST(round(vat * 100) AS HUGEINT) AS v, CAST(round(net * 100) AS HUGEINT) AS n FROM sums
)
SELECT strftime(m, '%Y-%m') AS period, txn_count, gross, vat, net,
       CASE WHEN n = 0 THEN NULL ELSE
            CAST(CAST(sign(v) * sign(n) * ((2 * 10000 * abs(v) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.01
                 AS DECIMAL(10, 2)) END AS effective_rate_pct
FROM cents
