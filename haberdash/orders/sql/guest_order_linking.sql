WITH candidates AS (
    SELECT id AS order_id, order_number,
        coalesce(nullif(shipping_info.email, ''), nullif(payment_data.customer_email, '')) AS email
    FROM shop_orders
    WHERE user_id IS NULL
        AND (shipping_info.email IS NOT NULL OR payment_data.customer_email IS NOT NULL))
SELECT c.*, id AS user_id, id IS NOT NULL AS linked
FROM candidates c LEFT JOIN shop_users USING (email)
