SELECT row_number() OVER (ORDER BY count(*) DESC, c.name, p.name) AS position,
    c.name AS category_name, p.name AS product_name, count(*) AS total_sold,
    sum(quantity * i.price) AS revenue
FROM order_items i
JOIN shop_products p ON i.product_id = p.id AND source_table = 'products'
JOIN categories c ON c.id = category_id
GROUP BY c.name, p.name QUALIFY position <= 10
