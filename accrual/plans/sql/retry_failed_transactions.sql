-- New state of every queued failed transaction after one more attempt at 2026-06-15.
WITH assessed AS (
    SELECT t.*,
           coalesce(
               CASE WHEN m.id IS NULL THEN 'No active registrar mapping found for registrar ID: ' || t.registrar_id END,
               (SELECT min(e.error) FROM ledger_errors e WHERE e.id = t.id),
               CASE WHEN t.vat_amount > 0 AND t.amount_excl_vat = 0 THEN 'Tax rate undefined: VAT on a zero net amount' END
           ) AS error
    FROM billing_txns t
    LEFT JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
    WHERE t.sync_status = 'failed' AND t.retry_count < 3
)
SELECT id,
       CASE WHEN error IS NULL THEN 'posted' WHEN retry_count + 1 >= 3 THEN 'dead' ELSE 'failed' END AS sync_status,
       CAST(CASE WHEN error IS NULL THEN retry_count ELSE retry_count + 1 END AS INTEGER) AS retry_count,
       CASE WHEN error IS NULL THEN CAST(id AS VARCHAR) ELSE ledger_ref END AS ledger_ref,
       CASE WHEN error IS NULL THEN TIMESTAMP '2026-06-15 00:00:00' ELSE posted_at END AS posted_at,
       CASE WHEN error IS NULL THEN last_error ELSE error END AS last_error,
       TIMESTAMP '2026-06-15 00:00:00' AS updated_at
FROM assessed
