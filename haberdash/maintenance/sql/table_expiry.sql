SELECT fate, count(seq) AS row_count, min(received_at) AS oldest, max(received_at) AS newest
FROM (VALUES ('kept'), ('expired')) fates(fate)
LEFT JOIN payment_events ON fate = if(received_at < '2025-07-08', 'expired', 'kept')
GROUP BY fate
