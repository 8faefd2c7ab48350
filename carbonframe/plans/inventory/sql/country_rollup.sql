-- uses: current_emissions, actor_countries
SELECT country_id, depth, year, sector, units, datasource_id,
       sum(emissions) AS emissions, count(*) AS actors
FROM current_emissions e JOIN actor_countries c ON c.id = e.actor_id GROUP BY ALL
