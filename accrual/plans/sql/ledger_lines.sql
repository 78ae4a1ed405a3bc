-- The single line of each header; the VAT rate is rounded half up in cents of a percent.
WITH assessed AS (
    SELECT t.*
    FROM billing_txns t
    JOIN registrar_mappings m ON m.registrar_id = t.registrar_id AND m.is_active
    WHERE t.sync_status = 'pending'
      AND t.id NOT IN (SELECT id FROM ledger_errors)
      AND NOT (coalesce(t.vat_amount, 0) > 0 AND t.amount_excl_vat = 0)
), cents AS (
    SELECT *, CAST(round(vat_amount * 100) AS HUGEINT) AS v, CAST(round(amount_excl_vat * 100) AS HUGEINT) AS n
    FROM assessed
)
SELECT id AS ledger_id,
       'Top-Up | ' || registrar_name || ' | ' || coalesce(payment_method, 'null') AS description,
       1.0::DOUBLE AS quantity, CAST(amount_excl_vat AS DOUBLE) AS unit_price_excl,
       CASE WHEN vat_amount > 0 THEN
            CAST(CAST(sign(v) * sign(n) * ((2 * 10000 * abs(v) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.01 AS DOUBLE)
            ELSE 0.0 END AS tax_rate,
       0.0::DOUBLE AS discount, 1 AS stock_id, 1 AS warehouse_id, 1 AS tax_type_id
FROM cents
