-- uses: leaf_figures, masses, warming_factors
WITH rates AS (
    SELECT mass || ' ' || gas AS units, * FROM masses, warming_factors
), weighed AS (
    SELECT actor_id, year, datasource_id, gwp_set, gas,
           sum(emissions * tonnes * factor) AS tonnes_co2e
    FROM leaf_figures JOIN rates USING (units) GROUP BY ALL
)
SELECT *, abs(tonnes_co2e) / nullif(sum(abs(tonnes_co2e)) OVER report, 0) AS share
FROM weighed WINDOW report AS (PARTITION BY actor_id, year, datasource_id, gwp_set)
