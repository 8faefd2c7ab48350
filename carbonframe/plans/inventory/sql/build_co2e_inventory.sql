-- uses: current_emissions, convert_to_co2e, sector_ancestors
WITH gases AS (
    SELECT actor_id, year, datasource_id, sector, gas, tonnes_co2e
    FROM current_emissions e JOIN convert_to_co2e USING (id)
    WHERE status = 'converted' AND actor_id IN (SELECT id FROM actor)
      AND e.sector IN (SELECT id FROM sector EXCEPT SELECT parent_id FROM sector)
    QUALIFY row_number() OVER (PARTITION BY actor_id, year, datasource_id, sector, gas
                               ORDER BY created_at DESC, id DESC) = 1
), valued AS (
    SELECT actor_id, year, sector, datasource_id,
           coalesce(sum(tonnes_co2e) FILTER (gas = 'CO2e'), sum(tonnes_co2e)) AS tonnes_co2e,
           if(bool_or(gas = 'CO2e'), 1, count(*)) AS figures
    FROM gases GROUP BY ALL
), winners AS (
    SELECT actor_id, year, datasource_id
    FROM valued LEFT JOIN datasource d ON d.id = datasource_id
    GROUP BY actor_id, year, datasource_id, published_date
    QUALIFY row_number() OVER (PARTITION BY actor_id, year
        ORDER BY count(*) DESC, published_date DESC NULLS LAST, datasource_id) = 1
)
SELECT v.*, v.sector IN (SELECT id FROM sector_ancestors WHERE ancestor_id = 'LAND') AS land_use
FROM valued v JOIN winners USING (actor_id, year, datasource_id)
