-- LEDGER_POST_FAILED events and pages of fifty.
SELECT count(*) AS total, CAST(ceil(count(*) / 50) AS BIGINT) AS pages, 50 AS "limit"
FROM audit_logs WHERE event_type = 'LEDGER_POST_FAILED'
