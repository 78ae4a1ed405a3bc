-- Per registrar and month: top-ups by top-up month and recognized income by
-- recognition month, joined in full.
WITH topups AS (
    SELECT registrar_id, date_trunc('month', top_up_date) AS m, count(*) AS topup_count,
           sum(amount) AS gross_amount,
           sum(CASE WHEN transaction_type = 'Refund' THEN amount ELSE 0 END) AS refund_amount,
           sum(CASE WHEN sync_status = 'posted' THEN amount ELSE 0 END) AS posted_amount
    FROM billing_txns GROUP BY 1, 2
), income AS (
    SELECT registrar_id, date_trunc('month', recognition_month) AS m, sum(monthly_amount) AS recognized_amount
    FROM revenue_schedules WHERE is_recognized GROUP BY 1, 2
)
SELECT coalesce(t.registrar_id, i.registrar_id) AS registrar_id,
       strftime(coalesce(t.m, i.m), '%Y-%m') AS period,
       coalesce(t.topup_count, 0) AS topup_count,
       CAST(coalesce(t.gross_amount, 0) AS DECIMAL(28, 2)) AS gross_amount,
       CAST(coalesce(t.refund_amount, 0) AS DECIMAL(28, 2)) AS refund_amount,
       CAST(coalesce(t.posted_amount, 0) AS DECIMAL(28, 2)) AS posted_amount,
       CAST(coalesce(i.recognized_amount, 0) AS DECIMAL(28, 2)) AS recognized_amount
FROM topups t FULL JOIN income i ON t.registrar_id = i.registrar_id AND t.m = i.m
