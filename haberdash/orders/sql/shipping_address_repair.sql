WITH candidates AS (
    SELECT id AS order_id, shipping_info AS s, payment_data.delivery_type AS paid_delivery,
        coalesce(customer_info.address, payment_data.customer_address) AS a,
        (a['line1'] <> '' AND a['city'] <> '' AND a['postal_code'] <> '') IS TRUE AS repaired
    FROM shop_orders
    WHERE shipping_info.address IS NULL OR NOT shipping_info.has_address
        OR NOT shipping_info.is_valid)
SELECT order_id, repaired, s.address, s.address_line2, s.city, s.postal_code, s.country,
    s.has_address, s.is_valid, s.address_type, s.delivery_type
FROM candidates WHERE NOT repaired
UNION ALL
SELECT order_id, repaired, a.line1, a.line2, a.city, a.postal_code, a.country, true, true,
    'shipping', coalesce(nullif(s.delivery_type, ''), nullif(paid_delivery, ''), 'standard')
FROM candidates WHERE repaired
