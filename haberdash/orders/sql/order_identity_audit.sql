SELECT o.id AS order_id,
    if(shipping_info.email = u.email, 'linked_match', 'linked_other') AS identity,
    shipping_info.email AS email, user_id AS account_id
FROM shop_orders o LEFT JOIN shop_users u ON u.id = user_id WHERE user_id IS NOT NULL
UNION ALL
SELECT g.id, if(u.id IS NULL, 'unmatched_guest', 'linkable_guest'), g.email, u.id
FROM (
    SELECT id,
        coalesce(shipping_info.email, payment_data.customer_email, customer_info.email) AS email
    FROM shop_orders WHERE user_id IS NULL) g
LEFT JOIN shop_users u ON u.email = nullif(g.email, '')
