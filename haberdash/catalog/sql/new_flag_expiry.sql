SELECT source_table, id, name, created_at
FROM shop_products WHERE is_new AND created_at < '2025-03-15'
