-- Active mapping of every pending transaction, or the posting failure.
SELECT t.id, t.registrar_id, m.id AS mapping_id, m.account_id, m.account_name,
       CASE WHEN m.id IS NULL THEN 'No active registrar mapping found for registrar ID: ' || t.registrar_id END AS error
FROM billing_txns t
LEFT JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
WHERE t.sync_status = 'pending'
