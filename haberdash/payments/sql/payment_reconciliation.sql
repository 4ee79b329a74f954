WITH numbers AS (
    SELECT n.order_number, payment_data.payment_intent_id AS stored_intent,
        coalesce(total_amount, quoted) AS expected, checkout_intents
    FROM (
        SELECT order_number, arg_min(amount, seq) FILTER (kind = 'checkout') AS quoted,
            list(payment_intent) FILTER (kind = 'checkout') AS checkout_intents
        FROM webhook_events WHERE order_number IS NOT NULL GROUP BY 1) n
    LEFT JOIN shop_orders USING (order_number)
    QUALIFY row_number() OVER (PARTITION BY n.order_number ORDER BY id) = 1),
charges AS (
    SELECT n.order_number, object_id, arg_min(amount, seq) AS amount
    FROM numbers n JOIN webhook_events e ON coalesce(e.order_number = n.order_number,
        object_id = stored_intent OR list_contains(checkout_intents, object_id))
    WHERE kind = 'success' AND object_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT order_number, expected, count(object_id) AS payments, coalesce(sum(amount), 0) AS captured,
    CASE WHEN expected IS NULL THEN 'no_order' WHEN payments = 0 THEN 'unpaid'
        WHEN payments > 1 THEN 'charged_twice' WHEN captured <> expected THEN 'mismatch'
        ELSE 'ok' END AS verdict
FROM numbers LEFT JOIN charges USING (order_number) GROUP BY order_number, expected
