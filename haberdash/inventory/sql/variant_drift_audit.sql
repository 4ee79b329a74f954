WITH nested AS (
    SELECT source_table, product_id, size, color, count(*) AS n, sum(stock) AS stock
    FROM json_variants GROUP BY ALL),
flat AS (
    SELECT source_table, product_id, size, color, count(*) AS n, sum(stock) AS stock
    FROM product_variants WHERE active IS NOT FALSE GROUP BY ALL),
compared AS (
    SELECT coalesce(j.source_table, f.source_table) AS source_table,
        coalesce(j.product_id, f.product_id) AS product_id,
        coalesce(j.size, f.size) AS size, coalesce(j.color, f.color) AS color,
        CASE WHEN f.n IS NULL THEN 'json_only' WHEN j.n IS NULL THEN 'flat_only'
            WHEN j.n > 1 OR f.n > 1 THEN 'repeated'
            WHEN coalesce(j.stock, 0) <> coalesce(f.stock, 0) THEN 'stock_differs' END AS problem,
        coalesce(j.n, 0) AS json_rows, coalesce(f.n, 0) AS flat_rows,
        coalesce(j.stock, 0)::BIGINT AS json_stock, coalesce(f.stock, 0)::BIGINT AS flat_stock
    FROM nested j FULL JOIN flat f ON j.source_table = f.source_table
        AND j.product_id = f.product_id
        AND j.size IS NOT DISTINCT FROM f.size AND j.color IS NOT DISTINCT FROM f.color)
SELECT * FROM compared WHERE problem IS NOT NULL
