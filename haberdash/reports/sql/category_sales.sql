SELECT c.id AS category_id, c.name, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_sold,
    coalesce(sum(quantity * i.price), 0) AS sales_value
FROM categories c
LEFT JOIN shop_products p ON p.category_id = c.id AND source_table = 'products'
LEFT JOIN order_items i ON i.product_id = p.id
GROUP BY c.id, c.name
