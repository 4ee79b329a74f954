-- The amounts from which approx_order_value_percentiles picks.
SELECT date_trunc('month', created_at)::DATE AS month,
    coalesce(shipping_method, 'standard') AS method, list_sort(list(total_amount)) AS sorted
FROM shop_orders WHERE created_at IS NOT NULL GROUP BY ALL
