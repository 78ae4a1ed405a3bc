-- The eight most recently stored transactions.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
       id, source_ref, registrar_name, transaction_type, amount, sync_status, created_at
FROM billing_txns
ORDER BY created_at DESC, id DESC LIMIT 8
