WITH doomed AS (
    SELECT p.id FROM shop_products p LEFT JOIN brands b ON b.id = brand_id
    WHERE source_table = 'products' AND 'Valdorne' IN (brand, b.name)),
counts(table_name, deleted, stored) AS (
    SELECT 'shop_products', count(*) FILTER (source_table = 'products' AND id IN (FROM doomed)),
        count(*)
    FROM shop_products
    UNION ALL
    SELECT 'product_variants',
        count(*) FILTER (source_table = 'products' AND product_id IN (FROM doomed)), count(*)
    FROM product_variants
    UNION ALL
    SELECT 'product_feedback', count(*) FILTER (product_id IN (FROM doomed)), count(*)
    FROM product_feedback)
SELECT 'Valdorne' AS brand, table_name, deleted, stored - deleted AS remaining FROM counts
