-- Pending or processing rows untouched for more than 24 hours before 2026-04-01.
SELECT id, source_ref, registrar_id, sync_status, retry_count, updated_at,
       CAST((epoch_us(TIMESTAMP '2026-04-01 00:00:00') - epoch_us(updated_at)) // 3600000000 AS BIGINT) AS age_hours
FROM billing_txns
WHERE sync_status IN ('pending', 'processing')
  AND updated_at < TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 24 HOUR
