-- One row per element of each product's JSON list of variants.
WITH lists AS (
    SELECT source_table, id AS product_id,
        CASE WHEN json_valid(variants) THEN variants ELSE 'null' END::JSON AS list
    FROM shop_products),
elements AS (
    SELECT source_table, product_id,
        unnest(range(json_array_length(list)::INT)) AS pos, unnest(list -> '$[*]') AS element
    FROM lists WHERE json_type(list) = 'ARRAY')
SELECT source_table, product_id, pos,
    if(json_type(element, '$.size') IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL, element ->> '$.size')
        AS size,
    if(json_type(element, '$.color') IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL, element ->> '$.color')
        AS color,
    if(json_type(element, '$.colorLabel') IN ('OBJECT', 'ARRAY', 'BOOLEAN'), NULL,
        element ->> '$.colorLabel') AS color_label,
    if(regexp_full_match(element ->> '$.stock', '-?[0-9]+'),
        try_cast(element ->> '$.stock' AS INT), NULL) AS stock
FROM elements
