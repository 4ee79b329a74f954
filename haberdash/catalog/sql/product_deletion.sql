WITH judged AS (
    SELECT seq, source_table, product_id,
        CASE WHEN NOT EXISTS (FROM shop_products p
                WHERE p.source_table = r.source_table AND p.id = r.product_id) THEN 'not_found'
            WHEN EXISTS (FROM order_items i WHERE r.product_id = CASE r.source_table
                WHEN 'products' THEN i.product_id WHEN 'corner_products' THEN corner_product_id
                WHEN 'sneakers_products' THEN sneakers_product_id ELSE minots_product_id END)
                THEN if(source_table = 'corner_products', 'deactivated', 'refused')
            WHEN seq = min(seq) OVER (PARTITION BY source_table, product_id) THEN 'deleted'
            ELSE 'not_found' END AS outcome
    FROM shop_requests r WHERE kind = 'delete')
SELECT *,
    (SELECT count(*) FROM product_variants v
     WHERE outcome = 'deleted' AND v.source_table = j.source_table AND v.product_id = j.product_id)
        AS variants_deleted,
    (SELECT count(*) FROM product_feedback f
     WHERE outcome = 'deleted' AND j.product_id = CASE source_table
        WHEN 'products' THEN f.product_id WHEN 'corner_products' THEN corner_product_id END)
        AS feedback_deleted
FROM judged j
