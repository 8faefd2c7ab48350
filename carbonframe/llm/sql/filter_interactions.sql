WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), marks AS (
    SELECT doc_id, bool_or(quality = 1) AS is_good, bool_or(toxic = 1) AS is_toxic
    FROM labels GROUP BY doc_id
), judged AS (
    SELECT part, is_good, is_toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS FIRST) > 1, 'E', '')
    ) AS failed
    FROM texts LEFT JOIN marks USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::int AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(filter_order[:step - 1], failed, '') = filter_order[:step - 1] AS arrives
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (NOT arrives AND fails) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (arrives AND fails AND is_good) AS good_lost,
           count(*) FILTER (arrives AND fails AND is_toxic) AS toxic_lost,
           letter
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::bigint AS shapley,
       letter AS "filter"
FROM counted
