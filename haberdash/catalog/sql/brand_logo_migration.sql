WITH moved AS (
    SELECT *, 'https://cdn.example.com/brands/' || CASE name
        WHEN 'T.Q. Morvesk' THEN 'TQ/tq_2_b.png' WHEN 'D''Ambrecy' THEN 'DAMBRECY/dambrecy_b.png'
        ELSE replace(upper(name) || '/' || lower(name), ' ', '') || '_b.png' END AS url
    FROM brands)
SELECT id, name, url AS logo_url, name IN ('T.Q. Morvesk', 'D''Ambrecy') AS overridden,
    url IS DISTINCT FROM moved.logo_url AS changed
FROM moved
