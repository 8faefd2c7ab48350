SELECT actor_id, year, units, datasource_id, amount
FROM annual_series
WHERE series = 'emissionstotalexlulucf' AND isfinite(amount) AND units IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY actor_id, year, units, datasource_id ORDER BY created_at DESC, id DESC) = 1
