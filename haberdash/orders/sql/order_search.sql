WITH calls(call_no, text, page) AS (VALUES (1, 'salut', 1), (2, '12', 2), (3, 'express', 3)),
ranked AS (
    SELECT call_no, o.id AS order_id, order_number, email AS user_email, total_amount,
        o.created_at, count(*) OVER (PARTITION BY call_no) AS total_count,
        row_number() OVER (
            PARTITION BY call_no
            ORDER BY if(call_no = 1, o.created_at, NULL) DESC NULLS FIRST,
                CASE call_no WHEN 2 THEN total_amount::VARCHAR WHEN 3 THEN email END NULLS LAST,
                o.id) - (page - 1) * 10 AS position
    FROM calls, shop_orders o LEFT JOIN shop_users u ON u.id = user_id
    WHERE starts_with(o.id::VARCHAR, text) OR contains(lower(concat_ws(
        '|', order_number, email, status, payment_status, shipping_method, discount_code)), text))
SELECT call_no, position, order_id, order_number, user_email, total_amount, created_at,
    (SELECT list(p.name ORDER BY i.id) FROM order_items i
     LEFT JOIN shop_products p ON p.id = product_id AND source_table = 'products'
     WHERE i.order_id = r.order_id) AS product_names,
    total_count
FROM ranked r WHERE position BETWEEN 1 AND 10
