WITH newest AS (
    SELECT * FROM annual_series WHERE isfinite(amount)
    QUALIFY row_number() OVER (
        PARTITION BY series, actor_id, year ORDER BY created_at DESC, id DESC) = 1
)
SELECT actor_id, year, max(amount) FILTER (series = 'population') AS population,
       max(amount) FILTER (series = 'gdp') AS gdp,
       max(amount) FILTER (series = 'energyconsumption') AS energy
FROM newest GROUP BY ALL
