WITH main AS (SELECT id FROM shop_products WHERE source_table = 'products'),
corner AS (SELECT id FROM shop_products WHERE source_table = 'corner_products'),
sneakers AS (SELECT id FROM shop_products WHERE source_table = 'sneakers_products'),
kids AS (SELECT id FROM shop_products WHERE source_table = 'minots_products'),
checks(table_name, row_key, broken) AS (
    SELECT 'shop_users', id::VARCHAR,
        MAP {'unique:username': count(username) OVER (PARTITION BY username) > 1}
    FROM shop_users
    UNION ALL
    SELECT 'shop_products', source_table || ':' || id, MAP {
        'check:store_type': store_type NOT IN ('adult', 'kids', 'sneakers', 'cpcompany'),
        'fk:brand_id': brand_id NOTNULL AND brand_id NOT IN (SELECT id FROM brands),
        'fk:category_id': category_id NOTNULL AND category_id NOT IN (SELECT id FROM categories)}
    FROM shop_products
    UNION ALL
    SELECT 'product_variants', source_table || ':' || id, MAP {
        'fk:product_id': NOT EXISTS (FROM shop_products p
            WHERE p.source_table = v.source_table AND p.id = product_id)}
    FROM product_variants v
    UNION ALL
    SELECT 'shop_orders', id::VARCHAR, MAP {
        'null:order_number': order_number IS NULL,
        'null:status': status IS NULL,
        'null:payment_status': payment_status IS NULL,
        'unique:order_number': count(order_number) OVER (PARTITION BY order_number) > 1,
        'check:status': status
            NOT IN ('pending', 'processing', 'completed', 'shipped', 'delivered', 'cancelled'),
        'check:payment_status': payment_status
            NOT IN ('pending', 'completed', 'failed', 'refunded', 'paid', 'authorized'),
        'fk:user_id': user_id NOTNULL AND user_id NOT IN (SELECT id FROM shop_users)}
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', id::VARCHAR, MAP {
        'null:product_name': product_name IS NULL,
        'fk:order_id': order_id NOTNULL AND order_id NOT IN (SELECT id FROM shop_orders),
        'fk:product_id': product_id NOTNULL AND product_id NOT IN (FROM main),
        'fk:corner_product_id':
            corner_product_id NOTNULL AND corner_product_id NOT IN (FROM corner),
        'fk:sneakers_product_id':
            sneakers_product_id NOTNULL AND sneakers_product_id NOT IN (FROM sneakers),
        'fk:minots_product_id': minots_product_id NOTNULL AND minots_product_id NOT IN (FROM kids)}
    FROM order_items
    UNION ALL
    SELECT 'product_feedback', kind || ':' || id, MAP {
        'check:rating': rating NOT BETWEEN 1 AND 5,
        'fk:user_id': user_id NOTNULL AND user_id NOT IN (SELECT id FROM shop_users),
        'fk:product_id': product_id NOTNULL AND product_id NOT IN (FROM main),
        'fk:corner_product_id':
            corner_product_id NOTNULL AND corner_product_id NOT IN (FROM corner)}
    FROM product_feedback)
SELECT table_name, row_key, unnest([e.key FOR e IN map_entries(broken) IF e.value]) AS rule
FROM checks
