-- Rows breaking each declared rule of the transactions table.
WITH dup AS (
    SELECT source_ref FROM billing_txns GROUP BY source_ref HAVING count(*) > 1
), rules AS (
    SELECT id, unnest(list_filter([
        CASE WHEN transaction_type IS NULL THEN 'null:transaction_type' END,
        CASE WHEN description IS NULL THEN 'null:description' END,
        CASE WHEN domain_name IS NULL THEN 'null:domain_name' END,
        CASE WHEN vat_amount IS NULL THEN 'null:vat_amount' END,
        CASE WHEN registration_years IS NULL THEN 'null:registration_years' END,
        CASE WHEN length(source_ref) > 100 THEN 'length:source_ref' END,
        CASE WHEN length(registrar_id) > 100 THEN 'length:registrar_id' END,
        CASE WHEN length(registrar_name) > 255 THEN 'length:registrar_name' END,
        CASE WHEN length(transaction_type) > 50 THEN 'length:transaction_type' END,
        CASE WHEN length(domain_name) > 255 THEN 'length:domain_name' END,
        CASE WHEN length(description) > 500 THEN 'length:description' END,
        CASE WHEN length(payment_method) > 50 THEN 'length:payment_method' END,
        CASE WHEN length(package_name) > 255 THEN 'length:package_name' END,
        CASE WHEN transaction_type NOT IN ('Registration', 'Renewal', 'Auto Renewal', 'Restoration Fee',
            'Transfer Fee', 'Refund', 'Adjustment', 'Bank Payment', 'CC Payment', 'Access Fee', 'CC Fees',
            'Registrant Change Fee') THEN 'type' END,
        CASE WHEN sync_status NOT IN ('pending', 'processing', 'posted', 'failed', 'dead') THEN 'status' END,
        CASE WHEN amount - coalesce(vat_amount, 0) <> amount_excl_vat THEN 'net' END,
        CASE WHEN source_ref IN (SELECT source_ref FROM dup) THEN 'duplicate_ref' END
    ], lambda x: x IS NOT NULL)) AS rule
    FROM billing_txns
)
SELECT rule, count(*) AS violating_rows, min(id) AS first_id FROM rules GROUP BY rule
