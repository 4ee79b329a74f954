-- The checkout, success and failure events, with the fields that concern money.
SELECT seq, route AS kind, event_time,
    if(json_type(object, '$.id') = 'VARCHAR', nullif(object ->> '$.id', ''), NULL) AS object_id,
    if(json_type(object, '$.payment_intent') = 'VARCHAR',
        nullif(object ->> '$.payment_intent', ''), NULL) AS payment_intent,
    if(json_type(object, '$.metadata.order_number') = 'VARCHAR',
        nullif(object ->> '$.metadata.order_number', ''), NULL) AS order_number,
    try_cast(regexp_extract(
        json_extract(object, if(route = 'checkout', '$.amount_total', '$.amount')),
        '^-?[0-9]{1,10}$') AS BIGINT) * 0.01 AS amount
FROM webhook_deliveries WHERE route IN ('checkout', 'success', 'failure')
