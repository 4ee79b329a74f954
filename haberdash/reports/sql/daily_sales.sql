SELECT 'last_30_days' AS period, created_at::DATE AS day, count(*) AS order_count,
    sum(total_amount) AS amount
FROM shop_orders WHERE created_at BETWEEN '2025-05-16' AND '2025-06-15' GROUP BY 2
UNION ALL
SELECT 'last_7_days', created_at::DATE, count(*), sum(total_amount)
FROM shop_orders WHERE created_at >= '2025-06-08' GROUP BY 2
