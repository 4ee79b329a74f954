WITH pairs(store, target_table) AS (
    VALUES ('sneakers', 'sneakers_products'), ('kids', 'minots_products')),
sources AS (
    SELECT target_table, id FROM pairs
    JOIN shop_products ON source_table = 'products' AND store_type = store),
missing AS (FROM sources EXCEPT SELECT source_table, id FROM shop_products)
SELECT p.target_table, id AS missing_id,
    (SELECT count(*) FROM sources s WHERE s.target_table = p.target_table) AS source_count,
    (SELECT count(*) FROM shop_products WHERE source_table = p.target_table) AS target_count,
    count(id) OVER (PARTITION BY p.target_table) AS missing_count
FROM pairs p LEFT JOIN missing USING (target_table)
