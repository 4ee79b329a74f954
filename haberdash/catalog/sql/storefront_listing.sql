SELECT source_table, id,
    CASE source_table WHEN 'products' THEN 'adult' WHEN 'sneakers_products' THEN 'sneakers'
        ELSE 'kids' END AS store_type,
    name, price, image_url, row_number() OVER (ORDER BY name, source_table, id) AS position,
    (position - 1) // 50 + 1 AS page, ceil(count(*) OVER () / 50)::BIGINT AS total_pages,
    page < total_pages AS has_next, page > 1 AS has_previous
FROM shop_products p
WHERE active AND (source_table IN ('sneakers_products', 'minots_products')
    OR source_table = 'products' AND p.store_type = 'adult')
