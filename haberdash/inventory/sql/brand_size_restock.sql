SELECT v.source_table, product_id, pos, color, stock AS old_stock,
    coalesce(stock, 0)::BIGINT + 5 AS stock
FROM json_variants v
JOIN shop_products p ON p.source_table = v.source_table AND p.id = product_id
LEFT JOIN brands b ON b.id = brand_id
WHERE v.source_table = 'products' AND size = 'M' AND 'Valdorne' IN (p.brand, b.name)
