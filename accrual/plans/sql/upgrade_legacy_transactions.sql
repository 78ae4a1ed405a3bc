-- Stored rows with the later schema's defaults filled in.
SELECT id, source_ref, registrar_id, registrar_name,
       coalesce(transaction_type, 'Registration') AS transaction_type,
       coalesce(description, '') AS description, amount,
       coalesce(vat_amount, CAST(0 AS DECIMAL(18, 2))) AS vat_amount, amount_excl_vat,
       payment_method, top_up_date, coalesce(domain_name, 'unknown') AS domain_name,
       package_name, registration_years, raw_payload, sync_status, retry_count, ledger_ref,
       posted_at, last_error, created_at, updated_at
FROM billing_txns
