-- The true numbers that approx_brand_buyers estimates.
WITH bought AS (
    SELECT brand_id, user_id,
        unnest([year(created_at) || '-Q' || quarter(created_at), 'all']) AS period
    FROM lines_with_products JOIN shop_orders ON id = order_id
    WHERE brand_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT brand_id, period, count(*) AS line_count, count(DISTINCT user_id) AS buyers
FROM bought GROUP BY ALL
