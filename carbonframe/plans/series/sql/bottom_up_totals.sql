-- uses: current_totals, actor_ancestors
WITH RECURSIVE rooted AS (
    SELECT w.id FROM actor_ancestors w JOIN actor r ON r.id = w.ancestor_id
    ANTI JOIN actor p ON p.id = r.is_part_of
), rising AS (
    SELECT t.*, 'reported' AS origin FROM current_totals t JOIN rooted ON id = actor_id
    UNION ALL
    SELECT p.id, r.year, r.units, r.datasource_id, r.amount, 'summed'
    FROM rising r JOIN actor a ON a.id = r.actor_id JOIN actor p ON p.id = a.is_part_of
    ANTI JOIN current_totals t ON t.actor_id = p.id AND t.year = r.year AND t.units = r.units
         AND t.datasource_id = r.datasource_id
)
SELECT actor_id, year, units, datasource_id, sum(amount) AS amount, origin, count(*) AS reporters
FROM rising GROUP BY ALL
