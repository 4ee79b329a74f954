SELECT strftime(created_at, '%Y-%m-01') AS month, count(*) AS order_count,
    sum(total_amount) AS revenue, count(DISTINCT user_id) AS unique_customers
FROM shop_orders WHERE created_at >= '2024-06-15'
GROUP BY 1 ORDER BY 1 DESC LIMIT 12
