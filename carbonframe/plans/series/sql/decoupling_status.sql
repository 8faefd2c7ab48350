-- uses: current_totals, current_context
WITH ends AS (
    SELECT actor_id, units, datasource_id, min(year) AS first_year, max(year) AS last_year,
           arg_max(amount, year) / arg_min(amount, year) AS emissions_ratio,
           arg_max(gdp, year) / arg_min(gdp, year) AS gdp_ratio
    FROM current_totals JOIN current_context USING (actor_id, year)
    WHERE amount > 0 AND gdp > 0
    GROUP BY ALL HAVING count(*) > 1
)
SELECT actor_id, units, datasource_id, first_year, last_year,
       pow(emissions_ratio, 1 / (last_year - first_year)) - 1 AS emissions_rate,
       pow(gdp_ratio, 1 / (last_year - first_year)) - 1 AS gdp_rate,
       CASE WHEN gdp_ratio <= 1 THEN 'no_growth' WHEN emissions_ratio < 1 THEN 'absolute'
            WHEN emissions_ratio < gdp_ratio THEN 'relative' ELSE 'coupled' END AS status
FROM ends
