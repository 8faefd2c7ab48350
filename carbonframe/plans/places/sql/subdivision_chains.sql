-- uses: subdivision_ancestors
SELECT w.id, w.distance AS depth, w.ancestor_id AS last_id, l.is_part_of AS beyond,
       again.id IS NOT NULL AS looped
FROM subdivision_ancestors w
JOIN chosen_subdivisions l ON l.id = w.ancestor_id
LEFT JOIN chosen_subdivisions again ON again.id = l.is_part_of
QUALIFY w.distance = max(w.distance) OVER (PARTITION BY w.id)
