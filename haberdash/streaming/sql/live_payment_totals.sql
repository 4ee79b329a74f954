SELECT date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (kind = 'checkout') AS checkouts,
    count(*) FILTER (kind = 'success') AS successes,
    count(*) FILTER (kind = 'failure') AS failures,
    coalesce(sum(amount) FILTER (kind = 'success'), 0) AS captured
FROM webhook_events WHERE event_time IS NOT NULL GROUP BY 1
