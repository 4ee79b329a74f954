WITH refunds AS (
    SELECT order_id, nullif(last(args.refund_id ORDER BY seq), '') AS refund_id,
        arg_max(nullif(args.note, ''), seq) AS note
    FROM shop_requests JOIN shop_users u ON u.id = user_id
    WHERE kind = 'refund' AND is_admin GROUP BY order_id)
SELECT r.order_id, o.payment_status AS previous_payment_status, 'refunded' AS payment_status,
    r.refund_id, count(i.id) AS lines_refunded,
    count(i.id) FILTER (is_refunded IS NOT TRUE) AS newly_refunded, note AS admin_comment,
    total_amount
FROM refunds r JOIN shop_orders o ON o.id = r.order_id
LEFT JOIN order_items i ON i.order_id = o.id AND return_status = 'approved'
GROUP BY r.order_id, o.payment_status, r.refund_id, note, total_amount
