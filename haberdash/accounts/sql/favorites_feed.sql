SELECT f.id AS favorite_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY f.created_at DESC NULLS FIRST, f.id)
        AS position,
    source_table, p.id AS product_id, name, price, f.created_at AS favorited_at
FROM product_feedback f
JOIN shop_products p ON source_table = if(is_corner_product, 'corner_products', 'products')
    AND p.id = if(is_corner_product, corner_product_id, f.product_id)
WHERE kind = 'favorite' AND user_id IS NOT NULL AND is_corner_product IS NOT NULL
