-- New state of the pending transactions that fail at 2026-06-15.
WITH assessed AS (
    SELECT t.*,
           coalesce(
               CASE WHEN m.id IS NULL THEN 'No active registrar mapping found for registrar ID: ' || t.registrar_id END,
               (SELECT min(e.error) FROM ledger_errors e WHERE e.id = t.id),
               CASE WHEN t.vat_amount > 0 AND t.amount_excl_vat = 0 THEN 'Tax rate undefined: VAT on a zero net amount' END
           ) AS error
    FROM billing_txns t
    LEFT JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
    WHERE t.sync_status = 'pending'
)
SELECT id, CASE WHEN retry_count + 1 >= 3 THEN 'dead' ELSE 'failed' END AS sync_status,
       CAST(retry_count + 1 AS INTEGER) AS retry_count, error AS last_error,
       TIMESTAMP '2026-06-15 00:00:00' AS updated_at
FROM assessed WHERE error IS NOT NULL
