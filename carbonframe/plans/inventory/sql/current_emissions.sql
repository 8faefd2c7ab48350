SELECT actor_id, year, sector, units, datasource_id, id, emissions, created_at,
       count(*) OVER figure AS versions
FROM emissions e
WHERE isfinite(emissions)
WINDOW figure AS (PARTITION BY actor_id, year, sector, units, datasource_id)
QUALIFY row_number() OVER (figure ORDER BY created_at DESC, id DESC) = 1
