-- Documents written for the pending transactions that post, each with its line.
SELECT t.id AS ledger_id, CAST(t.id AS VARCHAR) AS ledger_ref, t.source_ref, t.amount AS total_incl,
       true AS has_line
FROM billing_txns t
JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
WHERE t.sync_status = 'pending'
  AND t.id NOT IN (SELECT id FROM ledger_errors)
  AND NOT (coalesce(t.vat_amount, 0) > 0 AND t.amount_excl_vat = 0)
