WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', '')) AS failed
    FROM texts),
kinds AS (
    SELECT part, failed, count(*) AS n,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS bad
    FROM judged GROUP BY part, failed),
letters(l) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
steps AS (
    SELECT concat(a.l, b.l, c.l, d.l, e.l) AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) places(step)
    WHERE list_unique([a.l, b.l, c.l, d.l, e.l]) = 5),
played AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM kinds, steps),
counted AS (
    SELECT part, filter_order, step, letter,
        sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
        sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
        sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
        sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
        sum(if(fails AND NOT gone, bad, 0))::BIGINT AS toxic_lost
    FROM played GROUP BY part, filter_order, step, letter)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
