-- uses: leaf_figures, sector_ancestors
WITH sums AS (
    SELECT actor_id, year, units, datasource_id, ancestor_id AS sector,
           sum(emissions) AS emissions, count(*) AS leaves
    FROM leaf_figures f JOIN sector_ancestors a ON a.id = f.sector GROUP BY ALL
)
SELECT s.*, c.emissions AS reported
FROM sums s LEFT JOIN current_emissions c USING (actor_id, year, units, datasource_id, sector)
