SELECT source_table, id, 'cpcompany' AS store_type, name, price, old_price,
    row_number() OVER (ORDER BY price, id) AS position, (position - 1) // 50 + 1 AS page,
    count(*) OVER () AS total_items, ceil(total_items / 50)::BIGINT AS total_pages,
    page < total_pages AS has_next, page > 1 AS has_previous
FROM shop_products WHERE active AND source_table = 'corner_products'
