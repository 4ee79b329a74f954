WITH moving AS (
    SELECT id, active,
        if(store_type = 'kids', 'minots_products', 'sneakers_products') AS new_table
    FROM shop_products WHERE source_table = 'products' AND store_type IN ('sneakers', 'kids'))
SELECT m.id, new_table, if(t.id IS NULL, 'copied', 'exists') AS outcome,
    m.active IS TRUE AS was_active,
    (SELECT count(*) FROM product_variants v
     WHERE t.id IS NULL AND v.source_table = 'products' AND product_id = m.id) AS variants_copied,
    (SELECT count(*) FROM order_items WHERE product_id = m.id) AS lines_relinked,
    (SELECT count(*) FROM product_feedback WHERE product_id = m.id AND kind = 'review')
        AS reviews_relinked,
    (SELECT count(*) FROM product_feedback WHERE product_id = m.id AND kind = 'favorite')
        AS favorites_relinked
FROM moving m LEFT JOIN shop_products t ON t.source_table = new_table AND t.id = m.id
