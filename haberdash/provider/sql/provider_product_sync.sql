SELECT p.product_key, if(object_id IS NULL, 'create', 'update') AS action,
    object_id AS remote_id, p.name, collection,
    if(image_url <> '', [image_url], coalesce(images[:8], [])) AS images
FROM sellable_catalog p
LEFT JOIN provider_objects o ON object_type = 'product' AND o.product_key = p.product_key
QUALIFY row_number() OVER (PARTITION BY p.product_key ORDER BY o.created_at DESC, object_id) = 1
