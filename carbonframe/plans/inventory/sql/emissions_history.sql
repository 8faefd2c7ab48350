WITH changes AS (
    SELECT * FROM emissions e
    WHERE isfinite(emissions)
    QUALIFY emissions IS DISTINCT FROM lag(emissions) OVER (
        PARTITION BY actor_id, year, sector, units, datasource_id ORDER BY created_at, id)
)
SELECT id, (row_number() OVER figure)::INTEGER AS version, emissions, created_at AS valid_from,
       lead(created_at) OVER figure AS valid_to, lag(id) OVER figure AS previous_id,
       emissions - lag(emissions) OVER figure AS revision
FROM changes
WINDOW figure AS (PARTITION BY actor_id, year, sector, units, datasource_id ORDER BY created_at, id)
