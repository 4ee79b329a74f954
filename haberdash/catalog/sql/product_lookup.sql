SELECT seq, r.product_id, p.source_table,
    CASE p.source_table WHEN 'products' THEN 'adult' WHEN 'sneakers_products' THEN 'sneakers'
        WHEN 'minots_products' THEN 'kids' END AS store_type,
    name, price,
    EXISTS (FROM product_feedback f
        WHERE f.kind = 'favorite' AND f.user_id = r.user_id AND f.product_id = r.product_id)
        AS is_favorite
FROM shop_requests r
LEFT JOIN shop_products p ON p.id = r.product_id
    AND (p.source_table IN ('sneakers_products', 'minots_products')
        OR p.source_table = 'products' AND p.store_type = 'adult')
WHERE r.kind = 'view_product'
QUALIFY row_number() OVER (
    PARTITION BY seq
    ORDER BY list_position(['products', 'sneakers_products', 'minots_products'], p.source_table)
    ) = 1
