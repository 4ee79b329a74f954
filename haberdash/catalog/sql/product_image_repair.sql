WITH candidates AS (
    SELECT *, [url FOR url IN images IF contains(url, 'cdn.example.com')] AS hosted
    FROM shop_products
    WHERE source_table = 'products' AND images IS NOT NULL
        AND NOT contains(image_url, 'cdn.example.com'))
SELECT id, len(hosted) > 0 AS repaired, image_url AS old_image_url,
    coalesce(hosted[1], image_url) AS image_url, if(repaired, hosted, images) AS images,
    string_split(string_split(hosted[1], '/')[-1], '.')[1] AS asset_id
FROM candidates
