-- Top-up counts and amounts per UTC top-up day.
SELECT CAST(top_up_date AS DATE) AS top_up_day, count(*) AS txn_count,
       count(*) FILTER (WHERE sync_status = 'posted') AS posted_count,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS gross,
       CAST(sum(coalesce(vat_amount, 0)) AS DECIMAL(28, 2)) AS vat,
       CAST(sum(amount_excl_vat) AS DECIMAL(28, 2)) AS net
FROM billing_txns GROUP BY 1
