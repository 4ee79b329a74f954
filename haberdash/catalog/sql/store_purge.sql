WITH turns(turn, store) AS (VALUES (1, 'sneakers'), (2, 'kids'), (3, 'adult')),
fates AS (
    SELECT source_table, id,
        CASE WHEN source_table = 'sneakers_products' THEN 1
            WHEN source_table = 'minots_products' THEN 2
            WHEN source_table = 'products' AND store_type = 'adult' THEN 3 ELSE 4 END AS goes
    FROM shop_products),
all_rows AS (
    SELECT 'shop_products' AS table_name, goes FROM fates
    UNION ALL
    SELECT 'product_variants', coalesce(goes, 4)
    FROM product_variants v
    LEFT JOIN fates f ON f.source_table = v.source_table AND f.id = product_id
    UNION ALL
    SELECT 'order_items',
        CASE WHEN sneakers_product_id IN (SELECT id FROM fates WHERE goes = 1) THEN 1
            WHEN minots_product_id IN (SELECT id FROM fates WHERE goes = 2) THEN 2
            WHEN product_id IN (SELECT id FROM fates WHERE goes = 3) THEN 3 ELSE 4 END
    FROM order_items
    UNION ALL
    SELECT 'product_feedback', if(product_id IN (SELECT id FROM fates WHERE goes = 3), 3, 4)
    FROM product_feedback),
steps AS (
    SELECT *, unnest(['shop_products', 'product_variants', 'order_items', 'product_feedback'])
        AS table_name
    FROM turns)
SELECT store, table_name, count(*) FILTER (goes = turn) AS deleted,
    count(*) FILTER (goes > turn) AS remaining
FROM steps LEFT JOIN all_rows USING (table_name) GROUP BY ALL
