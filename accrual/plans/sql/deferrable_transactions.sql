-- Posted transactions of the four deferred types with a positive term.
SELECT id, registrar_id, transaction_type, amount_excl_vat, registration_years, top_up_date
FROM billing_txns
WHERE sync_status = 'posted'
  AND transaction_type IN ('Registration', 'Renewal', 'Auto Renewal', 'Transfer Fee')
  AND registration_years > 0
