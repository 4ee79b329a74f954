SELECT created_at::DATE + later::INTEGER AS day, count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue, count(DISTINCT user_id) AS buyers
FROM shop_orders, range(30) reach(later)
WHERE day <= DATE '2025-06-15'
GROUP BY day
