SELECT source_table, id, 'deleted' AS action, name, season, last_stock_update
FROM shop_products p
WHERE source_table IN ('products', 'sneakers_products') AND NOT active
    AND stock_status = 'archived'
    AND (last_stock_update IS NULL OR last_stock_update < '2024-06-15')
    AND NOT EXISTS (FROM order_items
        WHERE p.id = if(source_table = 'products', product_id, sneakers_product_id))
UNION ALL
SELECT source_table, id, 'archived', name, season, TIMESTAMP '2025-06-15'
FROM shop_products
WHERE source_table = 'sneakers_products' AND stock_status = 'seasonal'
    AND last_stock_update < '2024-12-15'
