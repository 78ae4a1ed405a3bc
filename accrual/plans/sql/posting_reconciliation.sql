-- Rows whose ledger reference and posting time disagree with their state.
WITH dup AS (
    SELECT ledger_ref FROM billing_txns WHERE ledger_ref IS NOT NULL
    GROUP BY ledger_ref HAVING count(*) > 1
), checked AS (
    SELECT id, sync_status, ledger_ref, retry_count, list_filter([
        CASE WHEN sync_status = 'posted' AND (ledger_ref IS NULL OR posted_at IS NULL) THEN 'posted_without_ref' END,
        CASE WHEN sync_status <> 'posted' AND (ledger_ref IS NOT NULL OR posted_at IS NOT NULL) THEN 'ref_without_post' END,
        CASE WHEN ledger_ref IN (SELECT ledger_ref FROM dup) THEN 'duplicate_ref' END,
        CASE WHEN posted_at < created_at THEN 'posted_before_created' END,
        CASE WHEN (sync_status = 'dead' AND retry_count < 3) OR (sync_status = 'failed' AND retry_count >= 3)
             THEN 'retries_over_limit' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM billing_txns
)
SELECT * FROM checked WHERE len(issues) > 0
