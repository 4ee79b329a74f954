WITH nested AS (
    SELECT order_id, list({
        id: id,
        product_table: CASE WHEN product_id IS NOT NULL THEN 'products'
            WHEN corner_product_id IS NOT NULL THEN 'corner_products'
            WHEN sneakers_product_id IS NOT NULL THEN 'sneakers_products'
            WHEN minots_product_id IS NOT NULL THEN 'minots_products' END,
        real_product_id:
            coalesce(product_id, corner_product_id, sneakers_product_id, minots_product_id),
        product_name: product_name, quantity: quantity, price: price, return_status: return_status
    } ORDER BY id) AS items
    FROM order_items GROUP BY order_id)
SELECT id AS order_id, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
    (position - 1) // 10 + 1 AS page, user_id, status, total_amount, coalesce(items, []) AS items
FROM shop_orders LEFT JOIN nested ON nested.order_id = id
