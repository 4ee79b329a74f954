WITH judged AS (
    SELECT seq, order_id,
        CASE WHEN o.id IS NULL THEN 'not_found'
            WHEN o.user_id = r.user_id OR is_admin THEN 'found' ELSE 'forbidden' END AS outcome
    FROM shop_requests r
    LEFT JOIN shop_orders o ON o.id = order_id LEFT JOIN shop_users u ON u.id = r.user_id
    WHERE kind = 'view_order')
SELECT j.*, order_number, status, total_amount,
    if(outcome = 'found', (SELECT count(*) FROM order_items i WHERE i.order_id = o.id), NULL)
        AS line_count
FROM judged j LEFT JOIN shop_orders o ON o.id = order_id AND outcome = 'found'
