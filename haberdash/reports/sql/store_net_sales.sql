WITH sold AS (
    SELECT strftime(created_at, '%Y-%m') AS sold_in,
        CASE WHEN product_id IS NOT NULL THEN 'products'
            WHEN corner_product_id IS NOT NULL THEN 'corner_products'
            WHEN sneakers_product_id IS NOT NULL THEN 'sneakers_products'
            WHEN minots_product_id IS NOT NULL THEN 'minots_products' ELSE 'none' END AS sold_by,
        order_id, quantity, price,
        if(return_status = 'approved', least(coalesce(return_quantity, 0), quantity), 0) AS back
    FROM order_items JOIN shop_orders o ON o.id = order_id
    WHERE created_at IS NOT NULL AND status IS DISTINCT FROM 'cancelled')
SELECT coalesce(sold_in, 'all') AS month, coalesce(sold_by, 'all') AS store,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(quantity * price) AS gross, sum(back * price) AS returned, gross - returned AS net
FROM sold GROUP BY CUBE (sold_in, sold_by) HAVING count(*) > 0
