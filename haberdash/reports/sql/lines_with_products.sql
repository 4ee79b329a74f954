-- Each order line with the existing product that its first filled key column names.
SELECT order_id, quantity, brand_id, category_id
FROM order_items JOIN shop_products p
    ON p.id = coalesce(product_id, corner_product_id, sneakers_product_id, minots_product_id)
    AND source_table = CASE WHEN product_id IS NOT NULL THEN 'products'
        WHEN corner_product_id IS NOT NULL THEN 'corner_products'
        WHEN sneakers_product_id IS NOT NULL THEN 'sneakers_products' ELSE 'minots_products' END
