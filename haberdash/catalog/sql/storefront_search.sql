WITH shown AS (
    SELECT * REPLACE (
        CASE source_table WHEN 'products' THEN 'adult' WHEN 'sneakers_products' THEN 'sneakers'
            ELSE 'kids' END AS store_type)
    FROM shop_products p
    WHERE active AND (source_table IN ('sneakers_products', 'minots_products')
        OR source_table = 'products' AND p.store_type = 'adult')),
searches AS (
    SELECT seq, criteria AS c, if(criteria.page >= 1, criteria.page, 1)::BIGINT AS page,
        if(criteria.page_size >= 1, criteria.page_size, 50)::BIGINT AS size,
        '%' || lower(coalesce(criteria.term, '')) || '%' AS pattern
    FROM shop_requests WHERE kind = 'search'),
ranked AS (
    SELECT seq, source_table || ':' || id AS hit,
        {price: if(c.sort_by = 'price', price, 0), name: if(c.sort_by = 'price', '', name)} AS key,
        row_number() OVER (
            PARTITION BY seq
            ORDER BY if(c.direction = 'desc', key, NULL) DESC, key, source_table, id) AS place
    FROM searches, shown p
    WHERE (coalesce(c.store_type, '') = '' OR c.store_type = p.store_type)
        AND (c.category_id IS NULL OR c.category_id = p.category_id)
        AND (c.brand_id IS NULL OR c.brand_id = p.brand_id)
        AND (c.brand_id IS NOT NULL OR coalesce(c.brand, '') = '' OR c.brand = p.brand)
        AND (c.featured IS NULL OR c.featured = p.featured)
        AND price BETWEEN coalesce(c.min_price, price) AND coalesce(c.max_price, price)
        AND (lower(name) LIKE pattern OR lower(description) LIKE pattern))
SELECT seq, count(hit) AS total_items, ceil(count(hit) / size)::BIGINT AS total_pages,
    coalesce(list(hit ORDER BY place) FILTER ((place - 1) // size + 1 = page), []) AS hits
FROM searches LEFT JOIN ranked USING (seq) GROUP BY seq, size
