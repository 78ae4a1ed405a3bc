-- Each top-up with the nearest earlier one of the same registrar, type, amount and domain within a day.
WITH t AS (
    SELECT *, lower(regexp_replace(domain_name, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g')) AS d FROM billing_txns
), pairs AS (
    SELECT b.id, b.source_ref, b.registrar_id, b.domain_name, b.amount, b.top_up_date,
           a.id AS earlier_id, a.source_ref AS earlier_ref,
           row_number() OVER (PARTITION BY b.id ORDER BY a.top_up_date DESC, a.id DESC) AS k
    FROM t a JOIN t b ON a.registrar_id = b.registrar_id AND a.amount = b.amount AND a.d = b.d AND a.d <> ''
      AND a.transaction_type IS NOT DISTINCT FROM b.transaction_type
      AND (a.top_up_date, a.id) < (b.top_up_date, b.id) AND b.top_up_date - a.top_up_date <= INTERVAL 24 HOUR
)
SELECT id, source_ref, registrar_id, domain_name, amount, top_up_date, earlier_id, earlier_ref FROM pairs WHERE k = 1
