WITH given AS (
    SELECT seq, received_at, source_table, product_id AS id, product.*,
        if(json_valid(product.images), product.images, 'null')::JSON AS parsed
    FROM shop_requests WHERE kind = 'patch'),
patches AS (
    SELECT *, [url FOR url IN if(json_type(parsed) = 'ARRAY',
        [e ->> '$' FOR e IN json_extract(parsed, '$[*]') IF json_type(e) = 'VARCHAR'],
        [trim(e, ' ') FOR e IN string_split(images, ',')]) IF contains(url, 'cdn.example.com')]
        AS hosted
    FROM given),
latest AS (
    SELECT source_table, id, arg_max(name, seq) AS name, arg_max(description, seq) AS description,
        arg_max(price, seq) AS price, arg_max(old_price, seq) AS old_price,
        arg_max(active, seq) AS active, arg_max(featured, seq) AS featured,
        arg_max(hosted, seq) FILTER (len(hosted) > 0) AS hosted,
        arg_max(received_at, seq) AS updated_at, count(*) AS patches
    FROM patches GROUP BY ALL)
SELECT source_table, id, coalesce(l.name, p.name) AS name,
    coalesce(l.description, p.description) AS description, coalesce(l.price, p.price) AS price,
    coalesce(l.old_price, p.old_price) AS old_price, coalesce(l.active, p.active) AS active,
    coalesce(l.featured, p.featured) AS featured, coalesce(hosted[1], image_url) AS image_url,
    coalesce(hosted, images) AS images, l.updated_at, patches
FROM shop_products p JOIN latest l USING (source_table, id)
