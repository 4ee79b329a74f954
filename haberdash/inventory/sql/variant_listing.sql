SELECT source_table, product_id, id AS variant_id, size, color, stock,
    row_number() OVER (
        PARTITION BY source_table, product_id ORDER BY size NULLS LAST, color NULLS LAST, id)
        AS position
FROM product_variants WHERE active
