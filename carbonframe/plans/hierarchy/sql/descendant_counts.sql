-- uses: actor_ancestors
SELECT w.ancestor_id AS id,
       count(*) FILTER (w.distance = 1) AS children,
       count(*) FILTER (w.distance > 0 AND d.type IN ('adm1', 'adm2')) AS subdivisions,
       count(*) FILTER (w.distance > 0 AND d.type = 'city') AS cities,
       max(w.distance) AS height
FROM actor_ancestors w JOIN actor d ON d.id = w.id
GROUP BY w.ancestor_id
