SELECT row_number() OVER (ORDER BY count(*) DESC, user_id) AS position, user_id, username, email,
    count(*) AS orders_count, sum(total_amount) AS total_spent
FROM shop_users u JOIN shop_orders ON user_id = u.id
GROUP BY user_id, username, email QUALIFY position <= 5
