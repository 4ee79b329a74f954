SELECT d.code, if(object_id IS NULL, 'create', 'update') AS action, object_id AS remote_id,
    if(discount_type = 'percentage', discount_value, NULL) AS percent_off,
    if(discount_type = 'fixed', discount_value * 100, NULL)::BIGINT AS amount_off,
    nullif(max_uses, 0) AS max_redemptions, 'eur' AS currency, 'forever' AS duration
FROM discount_codes d LEFT JOIN provider_objects o ON object_type = 'coupon' AND o.code = d.code
WHERE d.active
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY created_at DESC, object_id) = 1
