-- Each distinct delivery with its parsed body and its route.
WITH parsed AS (
    SELECT DISTINCT seq, if(json_valid(body), body, 'null')::JSON AS doc FROM payment_events),
checked AS (
    SELECT seq, if(
        json_type(doc, '$.id') = 'VARCHAR' AND json_type(doc, '$.type') = 'VARCHAR'
            AND (doc ->> '$.id') <> '' AND (doc ->> '$.type') <> '', doc, NULL) AS doc
    FROM parsed)
SELECT seq, doc ->> '$.id' AS event_id, doc ->> '$.type' AS event_type,
    make_timestamp(
        if(json_type(doc, '$.created') LIKE '%BIGINT', doc ->> '$.created', NULL)::BIGINT * 1000000)
        AS event_time,
    CASE WHEN doc IS NULL THEN 'invalid'
        WHEN seq > min(seq) OVER (PARTITION BY event_id) THEN 'replay'
        WHEN event_type = 'checkout.session.completed' THEN 'checkout'
        WHEN event_type = 'payment_intent.succeeded' THEN 'success'
        WHEN event_type = 'payment_intent.payment_failed' THEN 'failure'
        ELSE 'ignored' END AS route,
    doc -> '$.data.object' AS object
FROM checked
