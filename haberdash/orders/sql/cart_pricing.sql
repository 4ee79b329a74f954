SELECT seq, units, outcome, subtotal,
    CASE WHEN subtotal IS NULL THEN NULL WHEN shipping_method = 'pickup' THEN 0
        WHEN shipping_method = 'express' THEN if(subtotal > 100 * k, 0, 1500)
        ELSE if(subtotal > 50 * k, 0, 800) END AS shipping,
    CASE WHEN subtotal IS NULL THEN NULL
        WHEN discount_type = 'percentage' THEN round(subtotal * discount_value * 0.01)
        WHEN discount_type = 'fixed' THEN round(least(k * discount_value, subtotal))
        ELSE 0 END::BIGINT AS discount,
    subtotal + shipping - discount AS total
FROM checked_carts, (VALUES ('as_written', 1), ('euros', 100)) readings(units, k)
