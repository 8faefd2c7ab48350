SELECT series, actor_id, units, datasource_id, year, id, amount
FROM annual_series WHERE isfinite(amount)
QUALIFY row_number() OVER (
    PARTITION BY series, actor_id, units, datasource_id, year ORDER BY created_at DESC, id DESC) = 1
