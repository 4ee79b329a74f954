SELECT order_id, order_number, user_id, status, i.id AS line_id,
    CASE WHEN product_id IS NOT NULL THEN 'products'
        WHEN corner_product_id IS NOT NULL THEN 'corner_products'
        WHEN sneakers_product_id IS NOT NULL THEN 'sneakers_products'
        WHEN minots_product_id IS NOT NULL THEN 'minots_products' END AS product_table,
    coalesce(product_id, corner_product_id, sneakers_product_id, minots_product_id)
        AS real_product_id,
    product_name, quantity, price, variant_info.size, variant_info.color
FROM order_items i JOIN shop_orders o ON o.id = order_id
