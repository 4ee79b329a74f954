WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, size, unnest(runs) AS passage, generate_subscripts(runs, 1) AS start
    FROM (
        SELECT is_item, id, size,
            [array_to_string(words[first:first + size - 1], ' ')
                FOR first IN range(1, len(words) - size + 2)] AS runs
        FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)
    )
), covered AS (
    SELECT found.id, item.id::VARCHAR AS item_id,
        unnest(range(found.start, found.start + found.size)) AS word
    FROM passages AS found JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT found.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM covered
    GROUP BY id
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
