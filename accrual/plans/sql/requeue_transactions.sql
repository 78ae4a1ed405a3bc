-- Outcome of manual retry requests at 2026-06-15.
WITH ids AS (SELECT DISTINCT id FROM retry_requests)
SELECT i.id,
       CASE WHEN t.id IS NULL THEN 'unknown' WHEN t.sync_status = 'posted' THEN 'refused' ELSE 'requeued' END AS outcome,
       CASE WHEN t.id IS NULL THEN NULL WHEN t.sync_status = 'posted' THEN t.sync_status ELSE 'pending' END AS sync_status,
       CAST(CASE WHEN t.id IS NULL THEN NULL WHEN t.sync_status = 'posted' THEN t.retry_count ELSE 0 END AS INTEGER) AS retry_count,
       CASE WHEN t.sync_status = 'posted' THEN t.last_error END AS last_error,
       CASE WHEN t.id IS NULL THEN NULL WHEN t.sync_status = 'posted' THEN t.updated_at
            ELSE TIMESTAMP '2026-06-15 00:00:00' END AS updated_at
FROM ids i LEFT JOIN billing_txns t ON t.id = i.id
