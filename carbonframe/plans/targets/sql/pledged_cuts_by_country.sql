-- uses: standing_targets, current_totals, actor_countries
WITH cuts AS (
    SELECT c.*, target_year, t.units, t.datasource_id, amount * target_value / 100 AS cut
    FROM standing_targets g
    JOIN current_totals t ON t.actor_id = g.actor_id AND t.year = g.baseline_year
    JOIN actor_countries c ON c.id = g.actor_id
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM actor_ancestors w JOIN cuts o ON o.id = w.ancestor_id
        WHERE w.id = c.id AND w.distance > 0 AND w.distance < c.depth AND o.units = c.units
          AND o.target_year = c.target_year AND o.datasource_id = c.datasource_id
    ) AS is_nested
    FROM cuts c
)
SELECT country_id, target_year, units, datasource_id, sum(cut) FILTER (depth = 0) AS national_cut,
       coalesce(sum(cut) FILTER (depth > 0 AND NOT is_nested), 0) AS subnational_cut,
       count(*) FILTER (depth > 0 AND NOT is_nested) AS counted,
       count(*) FILTER (is_nested) AS nested
FROM marked GROUP BY ALL
