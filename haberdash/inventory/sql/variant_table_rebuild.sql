SELECT v.* EXCLUDE (color_label), p.name AS product_name, store_reference, category_id, brand_id,
    price, active
FROM json_variants v JOIN shop_products p ON p.source_table = v.source_table AND p.id = product_id
