WITH entry AS (
    SELECT seq, unnest(range(len(entries))) AS entry_no, unnest(entries) AS e
    FROM shop_requests WHERE kind = 'deduct'),
resolved AS (
    SELECT entry.*, p.source_table
    FROM entry LEFT JOIN shop_products p ON p.id = e.product_id
    QUALIFY row_number() OVER (
        PARTITION BY seq, entry_no
        ORDER BY p.source_table IS DISTINCT FROM e.source_table, list_position(
            ['corner_products', 'sneakers_products', 'minots_products', 'products'], p.source_table)
        ) = 1),
matched AS (
    SELECT seq, entry_no, e.quantity, v.*,
        CASE WHEN coalesce(e.quantity, 0) < 1 THEN 'invalid'
            WHEN r.source_table IS NULL THEN 'no_product'
            WHEN v.pos IS NULL THEN 'no_variant' ELSE 'updated' END AS outcome
    FROM resolved r
    LEFT JOIN json_variants v ON v.source_table = r.source_table AND v.product_id = e.product_id
        AND v.size = e.size AND e.color IN (v.color, v.color_label) AND e.quantity >= 1
    QUALIFY row_number() OVER (PARTITION BY seq, entry_no ORDER BY v.pos) = 1)
SELECT seq, entry_no, outcome, source_table, product_id, pos,
    if(outcome = 'updated', greatest(0, coalesce(stock, 0) - sum(quantity) OVER so_far), NULL)::INT
        AS stock_after
FROM matched
WINDOW so_far AS (PARTITION BY source_table, product_id, pos ORDER BY seq, entry_no)
