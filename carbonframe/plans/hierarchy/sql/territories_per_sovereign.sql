-- uses: actor_ancestors
SELECT s.id AS sovereign_id, s.name AS sovereign_name, count(DISTINCT t.id) AS territories,
       array_to_string(list_sort(list(DISTINCT t.id)), ',') AS territory_ids,
       count(DISTINCT p.id) FILTER (p.type IN ('adm1', 'adm2', 'city')) AS places
FROM actor s
JOIN actor t ON t.sovereign_code = s.id AND t.type = 'territory'
JOIN actor_ancestors w ON w.ancestor_id = t.id
JOIN actor p ON p.id = w.id
GROUP BY s.id, s.name
