-- Rows where a searched column contains 'ka_o' as a case-insensitive LIKE pattern.
SELECT id, source_ref, registrar_name, domain_name FROM billing_txns
WHERE coalesce(lower(registrar_name) LIKE '%ka_o%' ESCAPE '\', false)
   OR coalesce(lower(source_ref) LIKE '%ka_o%' ESCAPE '\', false)
   OR coalesce(lower(domain_name) LIKE '%ka_o%' ESCAPE '\', false)
   OR coalesce(lower(transaction_type) LIKE '%ka_o%' ESCAPE '\', false)
   OR coalesce(lower(description) LIKE '%ka_o%' ESCAPE '\', false)
