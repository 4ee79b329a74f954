SELECT p.id,
    CASE WHEN brand = b.name THEN 'both' WHEN brand = 'Valdorne' THEN 'text' ELSE 'link' END
        AS matched_by,
    'Soldes ' || p.name AS name, price AS previous_price, round(price * 0.85, 2) AS price,
    old_price, true AS featured
FROM shop_products p LEFT JOIN brands b ON b.id = brand_id
WHERE source_table = 'products' AND 'Valdorne' IN (brand, b.name)
