WITH uses AS (
    SELECT id, name, (SELECT count(*) FROM shop_products WHERE brand = b.name) AS named_by,
        (SELECT count(*) FROM shop_products WHERE brand_id = b.id) AS linked_by
    FROM brands b)
SELECT *, named_by = 0 AND linked_by = 0 AS deleted FROM uses
