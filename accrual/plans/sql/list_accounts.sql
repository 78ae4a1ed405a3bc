-- The first 500 named ledger accounts by name.
SELECT CAST(row_number() OVER (ORDER BY lower(account_name), account_name, account_id) AS INTEGER) AS position,
       account_id, account_name, account_code
FROM ledger_accounts WHERE account_name IS NOT NULL
ORDER BY lower(account_name), account_name, account_id LIMIT 500
