WITH checked AS (
    SELECT seq, user_id, product_id, name,
        CASE WHEN u.id IS NULL THEN 'no_user'
            WHEN product_id IS NULL OR (args.rating BETWEEN 1 AND 5 AND args.note <> '') IS NOT TRUE
                THEN 'invalid'
            WHEN p.id IS NULL THEN 'no_product'
            WHEN EXISTS (FROM product_feedback f
                WHERE f.kind = 'review' AND f.user_id = r.user_id AND f.product_id = r.product_id)
                THEN 'duplicate' END AS problem
    FROM shop_requests r LEFT JOIN shop_users u ON u.id = user_id
    LEFT JOIN shop_products p ON p.id = product_id AND p.source_table = 'products'
    WHERE kind = 'review')
SELECT seq, user_id, product_id,
    coalesce(problem, if(seq = min(seq) OVER (PARTITION BY user_id, product_id, problem),
        'accepted', 'duplicate')) AS outcome,
    if(outcome = 'accepted', name, NULL) AS product_name
FROM checked
