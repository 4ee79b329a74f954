WITH main AS (
    SELECT p.*, b.name AS linked FROM shop_products p LEFT JOIN brands b ON b.id = brand_id
    WHERE source_table = 'products'),
names AS (SELECT name FROM brands UNION SELECT brand FROM main WHERE brand IS NOT NULL)
SELECT n.name, row_number() OVER (ORDER BY n.name) AS position, count(id) AS total,
    count(*) FILTER (active) AS active, count(*) FILTER (is_new) AS new_count,
    count(*) FILTER (featured) AS featured, count(*) FILTER (store_type = 'adult') AS adult,
    count(*) FILTER (store_type = 'kids') AS kids,
    count(*) FILTER (store_type = 'sneakers') AS sneakers,
    count(*) FILTER (store_type = 'cpcompany') AS cpcompany,
    total - adult - kids - sneakers - cpcompany AS other
FROM names n LEFT JOIN main ON n.name IN (brand, linked) GROUP BY n.name
