-- Dead transactions and whether an active mapping exists for them now.
SELECT id, source_ref, registrar_id, registrar_name, amount, retry_count, last_error,
       created_at, updated_at,
       EXISTS (SELECT 1 FROM registrar_mappings m WHERE m.registrar_id = t.registrar_id AND m.is_active)
           AS has_active_mapping
FROM billing_txns t WHERE sync_status = 'dead'
