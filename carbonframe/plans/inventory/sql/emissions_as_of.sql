SELECT actor_id, year, sector, units, datasource_id, id, emissions, created_at
FROM emissions e
WHERE isfinite(emissions) AND created_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY actor_id, year, sector, units, datasource_id ORDER BY created_at DESC, id DESC) = 1
