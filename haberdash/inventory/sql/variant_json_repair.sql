WITH parsed AS (
    SELECT source_table, id AS product_id, variants,
        CASE WHEN json_valid(variants) THEN variants ELSE 'null' END::JSON AS list
    FROM shop_products),
key_sets AS (
    SELECT *, [json_keys(element) FOR element IN json_extract(list, '$[*]')] AS keys FROM parsed),
shaped AS (
    SELECT *,
        CASE WHEN variants IS NULL THEN 'missing'
            WHEN json_type(list) <> 'ARRAY' THEN 'non_array'
            WHEN json_array_length(list) = 0 THEN 'empty'
            WHEN list_bool_or([list_has_all(k, ['size', 'color', 'stock']) FOR k IN keys]) THEN 'ok'
            ELSE 'bad_keys' END AS shape,
        list_bool_or([
            list_has_any(k, ['size', 'taille']) AND list_has_any(k, ['color', 'couleur'])
                AND list_contains(k, 'stock') FOR k IN keys]) AS curable
    FROM key_sets),
stocks AS (SELECT source_table, product_id, sum(stock) AS stock FROM json_variants GROUP BY ALL)
SELECT source_table, product_id, shape,
    if(json_type(list) = 'ARRAY', json_array_length(list)::INT, NULL) AS elements,
    CASE WHEN shape = 'bad_keys' AND curable THEN 'mapped'
        WHEN shape IN ('bad_keys', 'non_array') THEN 'reset' ELSE 'kept' END AS action,
    if(action = 'reset', 0, coalesce(stock, 0))::BIGINT AS stock_after
FROM shaped LEFT JOIN stocks USING (source_table, product_id)
