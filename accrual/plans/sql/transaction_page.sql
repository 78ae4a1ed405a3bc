-- First page of twenty transactions, newest stored first.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
       * EXCLUDE (raw_payload)
FROM billing_txns
ORDER BY created_at DESC, id DESC LIMIT 20
