WITH wanted AS (
    SELECT product_key, v.id AS variant_id,
        (coalesce(v.price, p.price) * 100)::BIGINT AS unit_amount,
        (SELECT object_id FROM provider_objects o
         WHERE object_type = 'product' AND o.product_key = p.product_key
         ORDER BY o.created_at DESC, object_id LIMIT 1) AS remote_id
    FROM sellable_catalog p
    LEFT JOIN product_variants v
        ON v.source_table = p.source_table AND product_id = p.id AND (v.active OR NOT corner)
    WHERE v.active IS NOT FALSE)
SELECT w.product_key, w.variant_id, w.unit_amount, object_id AS price_id,
    CASE WHEN object_id IS NULL THEN 'create' WHEN o.unit_amount = w.unit_amount THEN 'keep'
        ELSE 'replace' END AS action
FROM wanted w
LEFT JOIN provider_objects o ON object_type = 'price' AND active AND parent_id = remote_id
    AND (w.variant_id IS NULL OR w.variant_id = o.variant_id)
QUALIFY row_number() OVER (
    PARTITION BY w.product_key, w.variant_id ORDER BY created_at DESC, object_id) = 1
