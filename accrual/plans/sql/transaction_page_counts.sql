-- Matching transactions and pages of twenty.
SELECT count(*) AS total, CAST(ceil(count(*) / 20) AS BIGINT) AS pages, 20 AS "limit"
FROM billing_txns
