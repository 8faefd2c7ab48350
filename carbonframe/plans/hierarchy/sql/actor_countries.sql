-- uses: actor_ancestors
SELECT w.id, arg_min(w.ancestor_id, w.distance) AS country_id, min(w.distance) AS depth
FROM actor_ancestors w JOIN actor c ON c.id = w.ancestor_id
WHERE c.type IN ('country', 'territory')
GROUP BY w.id
