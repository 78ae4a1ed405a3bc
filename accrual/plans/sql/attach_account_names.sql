-- The chosen account's name on each edit; both blank for an unknown account.
SELECT e.seq, a.account_id, a.account_name
FROM mapping_edits e LEFT JOIN ledger_accounts a ON a.account_id = e.account_id
