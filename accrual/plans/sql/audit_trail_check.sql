-- Transactions whose audit events don't fit their state, and events of
-- transactions that are not stored.
WITH told AS (
    SELECT entity_id,
           count(*) FILTER (event_type = 'TRANSACTION_RECEIVED') AS received,
           count(*) FILTER (event_type = 'LEDGER_POST_SUCCESS') AS successes,
           count(*) FILTER (event_type = 'LEDGER_POST_FAILED') AS failures
    FROM audit_logs
    WHERE entity_type = 'transaction' AND entity_id IS NOT NULL
    GROUP BY entity_id
), tested AS (
    SELECT CAST(t.id AS VARCHAR) AS entity_id, t.sync_status, t.retry_count,
           coalesce(received, 0) AS received_events, coalesce(successes, 0) AS success_events,
           coalesce(failures, 0) AS failure_events
    FROM billing_txns t LEFT JOIN told ON told.entity_id = CAST(t.id AS VARCHAR)
), listed AS (
    SELECT *, list_filter([
        CASE WHEN received_events != 1 THEN 'received' END,
        CASE WHEN sync_status = 'posted' AND success_events = 0 THEN 'success_missing' END,
        CASE WHEN sync_status != 'posted' AND success_events > 0 THEN 'success_unposted' END,
        CASE WHEN success_events > 1 THEN 'posted_twice' END,
        CASE WHEN failure_events < retry_count THEN 'failures' END], lambda x: x IS NOT NULL) AS issues
    FROM tested
)
SELECT * FROM listed WHERE len(issues) > 0
UNION ALL
SELECT entity_id, NULL, NULL, received, successes, failures, ['orphan']
FROM told WHERE entity_id NOT IN (SELECT CAST(id AS VARCHAR) FROM billing_txns WHERE id IS NOT NULL)
