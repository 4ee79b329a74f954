WITH stocked AS (
    SELECT source_table, product_id AS id,
        string_agg(coalesce(color, 'null') || '(' || coalesce(size, 'null') || '):' || stock, ', '
            ORDER BY pos) AS summary
    FROM json_variants WHERE stock > 0 GROUP BY ALL)
SELECT source_table, p.id, p.name, price, coalesce(b.name, '-') AS brand_name,
    if(images IS NULL, '-', coalesce(array_to_string(images, ', '), '')) AS images,
    if(tags IS NULL, 'Aucun tag', coalesce(array_to_string(tags, ', '), '')) AS tags,
    if(details IS NULL, '-', coalesce(array_to_string(details, ', '), '')) AS details,
    if(active, 'OUI', 'NON') AS active, if(is_new, 'OUI', 'NON') AS is_new,
    if(featured, 'OUI', 'NON') AS featured,
    if(variants IS NULL, 'Aucun', coalesce(summary, 'Stock épuisé')) AS stock_summary
FROM shop_products p
LEFT JOIN stocked USING (source_table, id) LEFT JOIN brands b ON b.id = brand_id
