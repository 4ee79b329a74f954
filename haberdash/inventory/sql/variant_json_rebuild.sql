WITH flat AS (
    SELECT source_table, product_id AS id,
        list({size: size, color: color, stock: stock} ORDER BY product_variants.id) AS list
    FROM product_variants GROUP BY source_table, product_id),
own AS (
    SELECT source_table, product_id AS id,
        list({size: size, color: color, stock: stock} ORDER BY pos) AS list
    FROM json_variants GROUP BY ALL)
SELECT source_table, id AS product_id, flat.list IS NOT NULL AS rebuilt,
    coalesce(flat.list, own.list, []) AS variants
FROM shop_products LEFT JOIN flat USING (source_table, id) LEFT JOIN own USING (source_table, id)
