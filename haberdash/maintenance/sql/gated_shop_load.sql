WITH required(table_name, written, field, filled) AS (
    SELECT 'brands', count(*), unnest(['id', 'name']), unnest([count(id), count(name)]) FROM brands
    UNION ALL
    SELECT 'categories', count(*), unnest(['id', 'name']), unnest([count(id), count(name)])
    FROM categories
    UNION ALL
    SELECT 'shop_users', count(*), unnest(['id', 'username', 'email']),
        unnest([count(id), count(username), count(email)])
    FROM shop_users
    UNION ALL
    SELECT 'shop_products', count(*), unnest(['id', 'source_table', 'name', 'price']),
        unnest([count(id), count(source_table), count(name), count(price)])
    FROM shop_products
    UNION ALL
    SELECT 'product_variants', count(*), unnest(['id', 'source_table', 'product_id']),
        unnest([count(id), count(source_table), count(product_id)])
    FROM product_variants
    UNION ALL
    SELECT 'shop_orders', count(*), unnest(['id', 'total_amount']),
        unnest([count(id), count(total_amount)])
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), unnest(['id', 'quantity', 'price']),
        unnest([count(id), count(quantity), count(price)])
    FROM order_items
    UNION ALL
    SELECT 'product_feedback', count(*), unnest(['id', 'kind']), unnest([count(id), count(kind)])
    FROM product_feedback
    UNION ALL
    SELECT 'addresses', count(*), unnest(['id', 'street', 'city', 'postal_code', 'country']),
        unnest([count(id), count(street), count(city), count(postal_code), count(country)])
    FROM addresses),
others(table_name, written, rule, broken) AS (
    SELECT 'shop_products', count(*), 'check:store_type',
        count(*) FILTER (store_type NOT IN ('adult', 'kids', 'sneakers', 'cpcompany'))
    FROM shop_products
    UNION ALL
    SELECT 'order_items', count(*), 'null:product_name', count(*) - count(product_name)
    FROM order_items
    UNION ALL
    SELECT 'product_feedback', count(*), 'check:rating', count(*) FILTER (rating NOT BETWEEN 1 AND 5)
    FROM product_feedback
    UNION ALL
    -- Missing order numbers and payment statuses are filled before the rows are written.
    SELECT 'shop_orders', count(*),
        unnest(['null:order_number', 'null:payment_status', 'null:status', 'check:status',
            'check:payment_status']),
        unnest([0, 0, count(*) - count(status),
            count(*) FILTER (status NOT IN (
                'pending', 'processing', 'completed', 'shipped', 'delivered', 'cancelled')),
            count(*) FILTER (payment_status NOT IN (
                'pending', 'authorized', 'paid', 'completed', 'failed', 'refunded'))])
    FROM shop_orders)
SELECT table_name, rule, false AS is_required, written AS rows_written, broken AS rows_broken
FROM others
UNION ALL
SELECT table_name, 'null:' || field, true, written, written - filled FROM required
