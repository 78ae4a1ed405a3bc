-- Every schedule row not yet recognized takes the time of the earliest run on or after its month.
SELECT transaction_id, registrar_id, domain_name, package_name, transaction_type, total_amount,
       monthly_amount, total_months, recognition_month, true AS is_recognized,
       (SELECT min(run_at) FROM recognition_runs
        WHERE CAST(run_at AS DATE) >= recognition_month) AS recognized_at, created_at
FROM revenue_schedules
WHERE NOT is_recognized
  AND recognition_month <= (SELECT max(CAST(run_at AS DATE)) FROM recognition_runs)
