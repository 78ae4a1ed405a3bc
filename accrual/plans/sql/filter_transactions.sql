-- Failed transactions topped up from 2025-01-01 to midnight at the start of 2025-12-31.
SELECT * EXCLUDE (raw_payload) FROM billing_txns
WHERE sync_status = 'failed'
  AND top_up_date >= TIMESTAMP '2025-01-01 00:00:00'
  AND top_up_date <= TIMESTAMP '2025-12-31 00:00:00'
