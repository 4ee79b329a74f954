SELECT product_key AS db_product_id, if(corner, 'corner', 'regular') AS product_type,
    concat(p.id) AS original_id, concat(if(corner, b.name, brand)) AS brand,
    concat(c.name) AS category, concat(c.name) AS category_full, collection, concat(sku) AS sku,
    concat(store_reference) AS store_reference, concat(material) AS material,
    concat(nullif(weight, 0)) AS weight, concat(dimensions) AS dimensions,
    if(corner, '', concat(store_type)) AS store_type, if(is_new, 'true', 'false') AS is_new,
    if(featured, 'true', 'false') AS is_featured,
    if(corner AND old_price > price, 'true', 'false') AS has_discount
FROM sellable_catalog p
LEFT JOIN brands b ON b.id = brand_id LEFT JOIN categories c ON c.id = category_id
