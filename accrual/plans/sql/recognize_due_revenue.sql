-- Schedule rows the nightly run at 2026-06-15 flags, after the change.
SELECT transaction_id, registrar_id, domain_name, package_name, transaction_type, total_amount,
       monthly_amount, total_months, recognition_month, true AS is_recognized,
       TIMESTAMP '2026-06-15 00:00:00' AS recognized_at, created_at
FROM revenue_schedules
WHERE NOT is_recognized AND recognition_month <= DATE '2026-06-15'
