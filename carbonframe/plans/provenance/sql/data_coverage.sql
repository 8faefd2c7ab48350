-- uses: actor_countries
WITH complete AS (
    SELECT actor_id FROM annual_series WHERE series IN ('population', 'gdp', 'energyconsumption')
    GROUP BY actor_id, year HAVING count(DISTINCT series) = 3
)
SELECT country_id, type, count(*) AS actors,
       count(*) FILTER (id IN (SELECT actor_id FROM emissions)) AS with_emissions,
       count(*) FILTER (id IN (SELECT actor_id FROM annual_series
                               WHERE series = 'emissionstotalexlulucf')) AS with_totals,
       count(*) FILTER (id IN (SELECT actor_id FROM targets)) AS with_targets,
       count(*) FILTER (id IN (SELECT actor_id FROM complete)) AS with_drivers
FROM actor LEFT JOIN actor_countries USING (id) GROUP BY country_id, type
