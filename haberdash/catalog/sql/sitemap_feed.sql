WITH stores(source_table, store_type) AS (
    VALUES ('products', 'adult'), ('sneakers_products', 'sneakers'), ('minots_products', 'kids'),
        ('corner_products', 'cpcompany'))
SELECT s.store_type, p.id::VARCHAR AS id, TIMESTAMP '2025-06-15' AS updated_at, true AS active,
    false AS deleted,
    (row_number() OVER (ORDER BY s.store_type, p.id::VARCHAR) - 1) // 1000 + 1 AS chunk
FROM shop_products p JOIN stores s USING (source_table)
