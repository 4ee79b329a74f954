-- Each cart with its outcome, its subtotal in cents and the discount code that applies.
WITH carts AS (FROM shop_requests WHERE kind = 'cart'),
entry AS (SELECT seq, unnest(range(len(entries))) AS entry_no, unnest(entries) AS e FROM carts),
checked AS (
    SELECT seq, entry_no, e.quantity, p.price,
        CASE WHEN p.id IS NULL THEN 'no_product' WHEN v.pos IS NULL THEN 'no_variant'
            WHEN coalesce(stock, 0) < e.quantity THEN 'no_stock' END AS problem
    FROM entry
    LEFT JOIN shop_products p ON p.source_table = 'products' AND p.id = e.product_id
    LEFT JOIN json_variants v ON v.source_table = 'products' AND v.product_id = p.id
        AND v.size = e.size AND lower(v.color) = lower(e.color)
    QUALIFY row_number() OVER (PARTITION BY seq, entry_no ORDER BY v.pos) = 1),
totals AS (
    SELECT seq,
        if(min(coalesce(quantity, 0)) < 1, 'invalid',
            coalesce(arg_min(problem, entry_no), 'priced')) AS outcome,
        if(outcome = 'priced', sum(price * quantity) * 100, NULL)::BIGINT AS subtotal
    FROM carts LEFT JOIN checked USING (seq) GROUP BY seq)
SELECT seq, outcome, subtotal, args.shipping_method, code, discount_type, discount_value
FROM carts JOIN totals USING (seq)
LEFT JOIN discount_codes ON code = args.discount_code AND active AND expires_at > received_at
    AND outcome = 'priced'
