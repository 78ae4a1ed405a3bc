-- First page of fifty LEDGER_POST_FAILED events, newest first.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position, *
FROM audit_logs WHERE event_type = 'LEDGER_POST_FAILED'
ORDER BY created_at DESC, id DESC LIMIT 50
