SELECT p.source_table, id, name, price,
    coalesce(bool_or(lower(color) = 'noir' AND size = 'M' AND stock > 0), false) AS same_variant
FROM shop_products p JOIN json_variants v ON v.source_table = p.source_table AND product_id = id
WHERE active GROUP BY p.source_table, id, name, price
HAVING bool_or(lower(color) = 'noir') AND bool_or(size = 'M') AND bool_or(stock > 0)
