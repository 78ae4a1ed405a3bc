-- Unposted transactions per registrar by state.
SELECT registrar_id,
       count(*) FILTER (WHERE sync_status = 'pending') AS pending,
       count(*) FILTER (WHERE sync_status = 'processing') AS processing,
       count(*) FILTER (WHERE sync_status = 'failed') AS failed,
       count(*) FILTER (WHERE sync_status = 'dead') AS dead,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS waiting_amount,
       min(created_at) AS oldest_created_at
FROM billing_txns WHERE sync_status IN ('pending', 'processing', 'failed', 'dead')
GROUP BY registrar_id
