-- Receipt headers of the pending transactions that post.
WITH assessed AS (
    SELECT t.*, m.account_id, m.account_name
    FROM billing_txns t
    JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
    WHERE t.sync_status = 'pending'
      AND t.id NOT IN (SELECT id FROM ledger_errors)
      AND NOT (coalesce(t.vat_amount, 0) > 0 AND t.amount_excl_vat = 0)
)
SELECT id AS ledger_id, 2 AS doc_type, account_id, 'Registrar Top-Up: ' || source_ref AS description,
       top_up_date AS doc_date, amount AS total_incl,
       coalesce(vat_amount, CAST(0 AS DECIMAL(18, 2))) AS total_tax, amount_excl_vat AS total_excl,
       account_name, 1 AS doc_version, 4 AS doc_state, 0 AS doc_flag, 0 AS orig_doc_id, source_ref
FROM assessed
