-- uses: leaf_figures
SELECT f.datasource_id, units, a.type AS actor_type,
       CASE WHEN year IS NULL AND sector IS NULL THEN 'all' WHEN year IS NULL THEN 'sector'
            WHEN sector IS NULL THEN 'year' ELSE 'year_sector' END AS detail,
       year, sector, count(*) AS figures, count(DISTINCT actor_id) AS actors,
       sum(emissions) AS emissions
FROM leaf_figures f JOIN actor a ON a.id = f.actor_id
GROUP BY f.datasource_id, units, a.type, CUBE (year, sector)
