SELECT row_number() OVER (PARTITION BY source_table ORDER BY id) AS position, source_table, id,
    store_reference, name
FROM shop_products WHERE store_reference ILIKE '%veste%' OR name ILIKE '%veste%'
QUALIFY position <= 10
