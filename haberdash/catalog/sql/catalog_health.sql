SELECT CASE grouping(source_table, store_type) WHEN 0 THEN 'store_type' WHEN 1 THEN 'table'
        ELSE 'all' END AS level,
    source_table, store_type, count(*) AS total, count(*) FILTER (active) AS active,
    count(*) FILTER (stock_status = 'in_stock') AS in_stock
FROM shop_products GROUP BY ROLLUP (source_table, store_type)
