-- New state of the pending transactions that post at 2026-06-15.
SELECT t.id, 'posted' AS sync_status, CAST(t.id AS VARCHAR) AS ledger_ref,
       TIMESTAMP '2026-06-15 00:00:00' AS posted_at, TIMESTAMP '2026-06-15 00:00:00' AS updated_at,
       t.retry_count, t.last_error
FROM billing_txns t
JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
WHERE t.sync_status = 'pending'
  AND t.id NOT IN (SELECT id FROM ledger_errors)
  AND NOT (coalesce(t.vat_amount, 0) > 0 AND t.amount_excl_vat = 0)
