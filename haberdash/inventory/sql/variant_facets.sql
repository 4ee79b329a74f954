SELECT source_table, product_id,
    list(DISTINCT color ORDER BY color NULLS LAST) AS colors,
    list(DISTINCT size ORDER BY size NULLS LAST) AS sizes
FROM product_variants WHERE active GROUP BY ALL
