WITH stores(store, own_table) AS (
    VALUES ('adult', 'products'), ('sneakers', 'sneakers_products'), ('kids', 'minots_products')),
listed AS (
    FROM shop_products
    WHERE source_table = 'products' AND active AND store_type <> 'deleted'
        AND coalesce(action_type, '') NOT IN ('delete', 'hardDelete', 'permDelete'))
SELECT 'stores' AS report, store AS store_type, count(id) AS total,
    if(count(id) = 0, NULL, count(*) FILTER (is_new)) AS new_count
FROM stores LEFT JOIN shop_products p
    ON source_table = own_table AND active AND (store <> 'adult' OR p.store_type = 'adult')
GROUP BY store
UNION ALL
SELECT 'collections', store_type, count(id), count(*) FILTER (is_new)
FROM listed FULL JOIN (SELECT unnest(['adult', 'kids', 'sneakers', 'cpcompany']) AS store_type)
    USING (store_type)
GROUP BY 2
