WITH coverage AS (
    SELECT source_table, count(*) AS product_count,
        count(*) FILTER (NOT regexp_full_match(variants, '\s*(null|\[\s*\])\s*')) AS with_variants
    FROM shop_products GROUP BY ALL),
sized AS (
    SELECT p.source_table, p.id, p.name, p.store_reference, count(*) AS n
    FROM shop_products p
    JOIN product_variants v ON v.source_table = p.source_table AND v.product_id = p.id
    GROUP BY ALL),
leaders AS (
    SELECT source_table,
        list({id: id, name: name, store_reference: store_reference, nb_variants: n}
            ORDER BY n DESC, id)[:5] AS list
    FROM sized GROUP BY ALL),
flat AS (SELECT source_table, count(*) AS n FROM product_variants GROUP BY ALL)
SELECT coverage.*, coalesce(n, 0) AS variant_rows,
    ((variant_rows * 100 // nullif(with_variants, 0)) * 0.01)::DECIMAL(20, 2) AS per_product,
    coalesce(list, []) AS top_products
FROM coverage LEFT JOIN flat USING (source_table) LEFT JOIN leaders USING (source_table)
