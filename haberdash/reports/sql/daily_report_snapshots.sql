WITH days AS (SELECT DATE '2025-06-08' + unnest(range(8))::INT AS stat_date),
report_rows AS (
    SELECT 'monthly_sales' AS stat_type, stat_date, count(*) AS n
    FROM days JOIN shop_orders ON created_at >= stat_date - INTERVAL 12 MONTH
    GROUP BY stat_date, date_trunc('month', created_at)
    QUALIFY row_number() OVER (PARTITION BY stat_date ORDER BY max(created_at) DESC) <= 12
    UNION ALL
    SELECT 'customer_stats', stat_date, count(*)
    FROM days JOIN shop_users ON created_at >= stat_date - INTERVAL 12 MONTH
    GROUP BY stat_date, date_trunc('month', created_at)
    UNION ALL
    SELECT 'top_products', stat_date, n
    FROM days, (
        SELECT count(*) AS n FROM order_items i
        JOIN shop_products p ON i.product_id = p.id AND source_table = 'products'
        JOIN categories c ON c.id = category_id
        GROUP BY c.name, p.name ORDER BY n DESC LIMIT 10)),
snapshots AS (
    SELECT unnest(['monthly_sales', 'customer_stats', 'top_products']) AS stat_type, stat_date
    FROM days)
SELECT stat_type, stat_date, count(n) AS row_count, coalesce(sum(n), 0)::BIGINT AS total
FROM snapshots LEFT JOIN report_rows USING (stat_type, stat_date) GROUP BY ALL
