SELECT b.id AS brand_id, b.name, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_sold,
    coalesce(sum(quantity * i.price), 0) AS sales_value
FROM brands b
LEFT JOIN shop_products p ON p.brand = b.name AND source_table = 'products'
LEFT JOIN order_items i ON i.product_id = p.id
GROUP BY b.id, b.name
