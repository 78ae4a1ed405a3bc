-- Posting followed by retry sweeps until nothing changes, run step by step in
-- a recursive query: step 0 posts the pending rows, every later step retries
-- the failed rows below the limit.
WITH RECURSIVE assessed AS (
    SELECT t.id, t.sync_status, t.retry_count,
           (m.id IS NULL OR t.id IN (SELECT id FROM ledger_errors)
            OR (t.vat_amount > 0 AND t.amount_excl_vat = 0)) AS fails
    FROM billing_txns t
    LEFT JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
    WHERE t.sync_status IN ('pending', 'failed')
), steps(step, id, sync_status, retry_count, attempts, fails) AS (
    SELECT 0, id,
           CASE WHEN sync_status <> 'pending' THEN sync_status
                WHEN NOT fails THEN 'posted' WHEN retry_count + 1 >= 3 THEN 'dead' ELSE 'failed' END,
           CASE WHEN sync_status = 'pending' AND fails THEN retry_count + 1 ELSE retry_count END,
           CASE WHEN sync_status = 'pending' THEN 1 ELSE 0 END, fails
    FROM assessed
    UNION ALL
    SELECT step + 1, id,
           CASE WHEN sync_status = 'failed' AND retry_count < 3 THEN
                CASE WHEN NOT fails THEN 'posted' WHEN retry_count + 1 >= 3 THEN 'dead' ELSE 'failed' END
                ELSE sync_status END,
           CASE WHEN sync_status = 'failed' AND retry_count < 3 AND fails THEN retry_count + 1 ELSE retry_count END,
           attempts + CASE WHEN sync_status = 'failed' AND retry_count < 3 THEN 1 ELSE 0 END, fails
    FROM steps WHERE step < 10
)
SELECT id, sync_status, CAST(retry_count AS INTEGER) AS retry_count, CAST(attempts AS INTEGER) AS attempts
FROM steps WHERE step = 10
