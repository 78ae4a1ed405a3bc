-- Failed transactions still allowed an attempt, oldest first.
SELECT row_number() OVER (ORDER BY created_at, id) AS queue_position,
       id, source_ref, registrar_id, retry_count, last_error, created_at
FROM billing_txns WHERE sync_status = 'failed' AND retry_count < 3
