-- Transactions that don't match the ledger's documents one to one, and
-- documents that belong to no transaction.
WITH compared AS (
    SELECT t.id, t.source_ref, t.sync_status, t.amount,
           (SELECT min(document_id) FROM ledger_documents d WHERE d.reference = t.source_ref) AS first_document,
           (SELECT count(*) FROM ledger_documents d WHERE d.reference = t.source_ref) AS n,
           (SELECT sum(total_incl) FROM ledger_documents d WHERE d.reference = t.source_ref) AS total,
           EXISTS (SELECT 1 FROM ledger_documents d WHERE d.reference = t.source_ref
                   AND (d.total_incl != coalesce(t.amount, 0) OR d.total_tax != coalesce(t.vat_amount, 0)
                        OR d.total_excl != coalesce(t.amount_excl_vat, 0))) AS differs
    FROM billing_txns t
), listed AS (
    SELECT id AS transaction_id, first_document AS document_id, source_ref AS reference,
           n AS document_count, amount, CAST(coalesce(total, 0) AS DECIMAL(28, 2)) AS ledger_amount,
           list_filter([CASE WHEN sync_status = 'posted' AND n = 0 THEN 'missing' END,
                        CASE WHEN sync_status != 'posted' AND n > 0 THEN 'unposted' END,
                        CASE WHEN n > 1 THEN 'doubled' END,
                        CASE WHEN differs THEN 'amount' END], lambda x: x IS NOT NULL) AS issues
    FROM compared
)
SELECT * FROM listed WHERE len(issues) > 0
UNION ALL
SELECT NULL, document_id, reference, 1, NULL, CAST(total_incl AS DECIMAL(28, 2)), ['extra']
FROM ledger_documents d
WHERE NOT EXISTS (SELECT 1 FROM billing_txns t WHERE t.source_ref = d.reference)
