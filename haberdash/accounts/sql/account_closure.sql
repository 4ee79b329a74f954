WITH judged AS (
    SELECT seq, user_id,
        CASE WHEN NOT EXISTS (FROM shop_users WHERE id = user_id) THEN 'not_found'
            WHEN EXISTS (FROM shop_orders o
                WHERE o.user_id = r.user_id AND status NOT IN ('delivered', 'cancelled'))
                THEN 'open_orders'
            WHEN seq = min(seq) OVER (PARTITION BY user_id) THEN 'closed'
            ELSE 'not_found' END AS outcome
    FROM shop_requests r WHERE kind = 'close_account')
SELECT *,
    (SELECT count(*) FROM product_feedback f
     WHERE outcome = 'closed' AND f.user_id = j.user_id AND kind = 'review') AS reviews_deleted,
    (SELECT count(*) FROM product_feedback f
     WHERE outcome = 'closed' AND f.user_id = j.user_id AND kind = 'favorite') AS favorites_deleted,
    (SELECT count(*) FROM shop_orders o WHERE outcome = 'closed' AND o.user_id = j.user_id)
        AS orders_kept
FROM judged j
