WITH counted AS (
    SELECT product_id, rating AS stars
    FROM product_feedback
    WHERE kind = 'review' AND rating BETWEEN 1 AND 5
    QUALIFY user_id IS NULL
        OR row_number() OVER (PARTITION BY product_id, user_id ORDER BY created_at NULLS LAST, id) = 1)
SELECT p.id AS product_id, count(stars) AS reviews_count,
    round((1000 * sum(stars) // count(stars))::BIGINT * 0.001, 2)::DECIMAL(3, 2) AS rating
FROM shop_products p LEFT JOIN counted c ON c.product_id = p.id
WHERE source_table = 'products'
GROUP BY p.id
