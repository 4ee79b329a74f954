SELECT f.id AS review_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY f.created_at DESC NULLS FIRST, f.id)
        AS position,
    product_id, name AS product_name, rating, review_text, f.created_at
FROM product_feedback f JOIN shop_products p ON p.id = product_id AND source_table = 'products'
WHERE kind = 'review' AND user_id IS NOT NULL
