SELECT 'shop_orders' AS table_name, id, 'order_number' AS column_name,
    printf('ORDER-%08d', id) AS new_value
FROM shop_orders WHERE order_number IS NULL
UNION ALL
SELECT 'shop_orders', id, 'payment_status', 'pending' FROM shop_orders WHERE payment_status IS NULL
UNION ALL
SELECT 'shop_orders', id, 'shipping_method', 'standard'
FROM shop_orders WHERE shipping_method IS NULL
UNION ALL
SELECT 'shop_orders', id, 'discount_amount', '0.00' FROM shop_orders WHERE discount_amount IS NULL
UNION ALL
SELECT 'shop_products', id, 'store_type', 'adult'
FROM shop_products WHERE source_table = 'products' AND store_type IS NULL
UNION ALL
SELECT 'shop_users', id, 'notification_settings',
    '{"email":true,"push":false,"marketing":false,"security":true}'
FROM shop_users WHERE notification_settings IS NULL
