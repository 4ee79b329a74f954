-- The products that are sent to the payment provider, with their key and collection.
SELECT *, source_table = 'corner_products' AS corner,
    if(corner, 'corner_', 'regular_') || id AS product_key,
    CASE WHEN is_new THEN 'Nouveautés' WHEN featured THEN 'Produits Vedettes'
        WHEN corner AND old_price > price THEN 'Promotions' WHEN corner THEN 'The Corner'
        ELSE 'Standard' END AS collection
FROM shop_products WHERE active AND (corner OR source_table = 'products' AND price > 0)
