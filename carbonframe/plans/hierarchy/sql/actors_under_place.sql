-- uses: actor_ancestors
SELECT a.id, a.name, a.type, w.distance, branch.ancestor_id AS branch_id
FROM actor a
JOIN actor_ancestors w ON w.id = a.id AND w.ancestor_id = 'XA'
JOIN actor_ancestors branch ON branch.id = a.id AND branch.distance = w.distance - 1
