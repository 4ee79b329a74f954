WITH cleaned AS (
    SELECT id, brand AS old_brand,
        CASE WHEN brand ILIKE '%valdorne%' THEN 'Valdorne'
            WHEN brand ILIKE '%orsk%' THEN 'Orsk & Fael'
            WHEN brand ILIKE '%kessal%' THEN 'Groupe Kessal'
            WHEN brand ILIKE '%élvarin%' THEN 'Élvarin'
            WHEN brand ILIKE '%brume%' THEN 'Groupe Kessal' END AS brand
    FROM shop_products WHERE source_table = 'products')
SELECT * FROM cleaned WHERE brand <> old_brand
