SELECT DISTINCT if(object_type = 'product', 1, 2) AS phase, object_id AS target,
    if(object_type = 'product', 'archive_product', 'deactivate_price') AS action,
    NULL::BIGINT AS batch_no
FROM provider_objects WHERE active AND object_type IN ('product', 'price')
UNION ALL
SELECT 3, product_key,
    if(product_key IN (SELECT product_key FROM provider_objects WHERE object_type = 'product'),
        'update_product', 'create_product'),
    (row_number() OVER (ORDER BY NOT corner, id) - 1) // 50 + 1
FROM sellable_catalog
