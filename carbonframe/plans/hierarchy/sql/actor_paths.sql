WITH RECURSIVE placed AS (
    SELECT id, name,
           CASE WHEN type IN ('country', 'territory') THEN id END AS country_id,
           CASE WHEN type = 'adm1' THEN id END AS adm1_id,
           coalesce(is_part_of, CASE WHEN country_id IS NOT NULL THEN 'EARTH' END) AS parent
    FROM actor
), walk AS (
    SELECT id, parent, [id] AS seen, country_id, adm1_id, name AS path FROM placed
    UNION ALL
    SELECT w.id, p.parent, list_append(w.seen, p.id), coalesce(w.country_id, p.country_id),
           coalesce(w.adm1_id, p.adm1_id), p.name || ' > ' || w.path
    FROM walk w JOIN placed p ON p.id = w.parent
    WHERE NOT list_contains(w.seen, p.id)
), ended AS (
    SELECT w.* FROM walk w ANTI JOIN actor p ON p.id = w.parent
)
SELECT id, seen[-1] AS root_id, (len(seen) - 1)::INTEGER AS depth, country_id, adm1_id, path
FROM actor LEFT JOIN ended USING (id)
