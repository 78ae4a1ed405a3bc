-- Each event with the one before and after it; times are summed by state.
WITH events AS (
    SELECT entity_id, created_at, id,
           CASE event_type WHEN 'TRANSACTION_RECEIVED' THEN 'pending' WHEN 'RETRY_TRIGGERED' THEN 'processing'
                           WHEN 'LEDGER_POST_FAILED' THEN 'failed' WHEN 'LEDGER_POST_SUCCESS' THEN 'posted' END AS state
    FROM audit_logs WHERE entity_type = 'transaction' AND entity_id IS NOT NULL
), steps AS (
    SELECT *, row_number() OVER life AS nth, coalesce(lag(state) OVER life, 'new') || '>' || state AS change,
           epoch_us(lead(created_at) OVER life) - epoch_us(created_at) AS lasted
    FROM events WHERE state IS NOT NULL WINDOW life AS (PARTITION BY entity_id ORDER BY created_at, id)
)
SELECT entity_id, arg_max(state, nth) AS last_state,
       coalesce(sum(lasted) FILTER (state = 'pending'), 0)::BIGINT AS pending_us,
       coalesce(sum(lasted) FILTER (state = 'processing'), 0)::BIGINT AS processing_us,
       coalesce(sum(lasted) FILTER (state = 'failed'), 0)::BIGINT AS failed_us,
       coalesce(list(change ORDER BY nth) FILTER (change NOT IN (
           'new>pending', 'pending>posted', 'pending>failed', 'processing>posted', 'processing>failed',
           'failed>processing', 'failed>posted', 'failed>failed')), []) AS illegal_changes
FROM steps GROUP BY entity_id
