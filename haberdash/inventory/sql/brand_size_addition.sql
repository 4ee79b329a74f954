SELECT v.source_table, product_id, count(*) AS pos, 'XXL' AS size,
    first(color ORDER BY v.pos) AS color, 3 AS stock
FROM json_variants v
JOIN shop_products p ON p.source_table = v.source_table AND p.id = product_id
LEFT JOIN brands b ON b.id = brand_id
WHERE v.source_table = 'products' AND 'Valdorne' IN (p.brand, b.name)
GROUP BY v.source_table, product_id HAVING count(*) FILTER (v.size = 'XXL') = 0
