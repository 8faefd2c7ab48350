-- uses: current_totals, current_context, actor_ancestors
SELECT own.actor_id, own.year, t.units, t.datasource_id, t.actor_id AS donor_id, w.distance,
       t.amount * own.population / donor.population AS estimate
FROM (SELECT * FROM current_context ANTI JOIN current_totals USING (actor_id, year)) own
JOIN actor_ancestors w ON w.id = own.actor_id
JOIN current_context donor ON donor.actor_id = w.ancestor_id AND donor.year = own.year
JOIN current_totals t ON t.actor_id = donor.actor_id AND t.year = donor.year
WHERE own.population > 0 AND donor.population > 0
QUALIFY w.distance = min(w.distance) OVER (PARTITION BY own.actor_id, own.year)
