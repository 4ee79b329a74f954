WITH stored AS (SELECT id AS order_id, shipping_info.* FROM shop_orders)
SELECT order_id, 'script' AS mode, coalesce(nullif(address, ''), 'Non spécifiée') AS address,
    'shipping' AS address_type, true AS has_address, true AS is_valid,
    coalesce(nullif(delivery_type, ''), 'standard') AS delivery_type
FROM stored s
WHERE (s.has_address AND s.is_valid AND s.address_type <> '' AND s.address <> '') IS NOT TRUE
UNION ALL
SELECT order_id, 'sql', coalesce(address, 'Non spécifiée'),
    if(address IS NULL, 'shipping', address_type), true, address IS NULL OR is_valid, delivery_type
FROM stored WHERE address IS NULL OR has_address IS NOT TRUE
