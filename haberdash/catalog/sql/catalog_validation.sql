WITH checked AS (
    SELECT source_table, id, name,
        CASE WHEN trim(name, ' ') = '' THEN 'no_name' WHEN price < 0 THEN 'bad_price'
            WHEN source_table <> 'corner_products' THEN NULL
            WHEN price = 0 THEN 'bad_price' WHEN old_price <= price THEN 'bad_old_price'
            WHEN EXISTS (FROM json_variants v
                WHERE v.source_table = p.source_table AND product_id = id
                    AND (size <> '' AND color <> '' AND stock >= 0) IS NOT TRUE)
                THEN 'bad_variant' END AS problem
    FROM shop_products p)
SELECT * FROM checked WHERE problem IS NOT NULL
