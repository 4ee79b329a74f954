WITH joiners AS (
    SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS new_users
    FROM shop_users WHERE created_at >= '2024-06-15' GROUP BY 1)
SELECT *,
    (SELECT count(DISTINCT user_id) FROM shop_orders
     WHERE created_at >= '2024-06-15' AND date_trunc('month', created_at) = month) AS active_users
FROM joiners
