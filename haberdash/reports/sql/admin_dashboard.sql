SELECT count(*) AS total_orders, coalesce(sum(total_amount), 0) AS total_revenue,
    (SELECT count(*) FROM shop_products WHERE source_table = 'products') AS total_products,
    (SELECT count(*) FROM shop_users) AS total_users,
    count(user_id) AS linked_orders, count(*) - count(user_id) AS guest_orders,
    ((2000 * count(user_id) + count(*)) // nullif(2 * count(*), 0)) * 0.1 AS linked_percent
FROM shop_orders
