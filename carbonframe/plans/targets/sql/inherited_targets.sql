-- uses: standing_targets, actor_ancestors
SELECT w.id AS actor_id, target_year, w.ancestor_id AS holder_id, distance, t.id AS target_id,
       baseline_year, target_value
FROM actor_ancestors w JOIN standing_targets t ON t.actor_id = w.ancestor_id
QUALIFY row_number() OVER (PARTITION BY w.id, target_year ORDER BY distance) = 1
