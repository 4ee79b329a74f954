SELECT row_number() OVER (ORDER BY sum(quantity) DESC, p.id) AS position, p.id AS product_id,
    name, sum(quantity)::BIGINT AS total_sold
FROM shop_products p JOIN order_items i ON i.product_id = p.id AND source_table = 'products'
GROUP BY p.id, name QUALIFY position <= 5
