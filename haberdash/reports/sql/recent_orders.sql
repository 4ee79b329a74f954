SELECT row_number() OVER (ORDER BY o.created_at DESC NULLS FIRST, o.id) AS position,
    o.id AS order_id, username AS customer, total_amount, o.created_at, status
FROM shop_orders o LEFT JOIN shop_users u ON u.id = user_id
QUALIFY position <= 5
