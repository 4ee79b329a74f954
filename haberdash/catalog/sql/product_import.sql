WITH submitted AS (
    SELECT seq, source_table, nullif(trim(product.name, ' '), '') AS name,
        nullif(trim(product.store_reference, ' '), '') AS store_reference,
        source_table = 'corner_products' AS corner,
        CASE WHEN coalesce(source_table, '')
                NOT IN ('products', 'corner_products', 'sneakers_products', 'minots_products')
                THEN 'bad_store'
            WHEN name IS NULL THEN 'no_name'
            WHEN coalesce(product.price, -1) < 0 OR corner AND product.price = 0 THEN 'bad_price'
            WHEN corner AND product.old_price <= product.price THEN 'bad_old_price'
            WHEN corner AND list_bool_or([
                (e.size <> '' AND e.color <> '' AND e.quantity >= 0) IS NOT TRUE FOR e IN entries])
                THEN 'bad_variant' END AS problem
    FROM shop_requests WHERE kind = 'create'),
judged AS (
    SELECT seq, source_table, name, store_reference, coalesce(problem, if(
        EXISTS (FROM shop_products p
            WHERE p.source_table = s.source_table AND p.store_reference = s.store_reference)
        OR EXISTS (FROM submitted e
            WHERE e.source_table = s.source_table AND e.store_reference = s.store_reference
                AND e.problem IS NULL AND e.seq < s.seq),
        'duplicate', 'created')) AS outcome
    FROM submitted s)
SELECT *, if(outcome = 'created',
    (SELECT coalesce(max(id), 0) FROM shop_products p WHERE p.source_table = j.source_table)
        + row_number() OVER (PARTITION BY source_table, outcome ORDER BY seq), NULL) AS new_id
FROM judged j
