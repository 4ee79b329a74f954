SELECT code, count(seq) AS new_uses, d.usage_count + new_uses AS usage_count,
    (max_uses > 0 AND d.usage_count + new_uses > max_uses) IS TRUE AS over_limit
FROM discount_codes d LEFT JOIN checked_carts USING (code)
GROUP BY code, d.usage_count, max_uses
