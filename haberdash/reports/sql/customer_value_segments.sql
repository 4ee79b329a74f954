WITH customers AS (
    SELECT u.id AS user_id, (DATE '2025-06-15' - max(o.created_at)::DATE)::INTEGER AS recency_days,
        count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS spent,
        bool_or(u.notification_settings.marketing IS TRUE) AS accepts_marketing
    FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
    WHERE o.created_at < TIMESTAMP '2025-06-15' AND status IS DISTINCT FROM 'cancelled'
    GROUP BY u.id),
scored AS (
    SELECT *,
        1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
        1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
        1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS spend_score
    FROM customers)
SELECT *, concat(recency_score, frequency_score, spend_score) AS segment FROM scored
