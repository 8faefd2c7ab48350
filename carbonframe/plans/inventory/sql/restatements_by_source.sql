WITH ends AS (
    SELECT datasource_id, year, first(emissions ORDER BY created_at, id) AS was,
           last(emissions ORDER BY created_at, id) AS stands
    FROM emissions e WHERE isfinite(emissions)
    GROUP BY actor_id, year, sector, units, datasource_id
)
SELECT datasource_id, year, count(*) AS figures, count(*) FILTER (stands > was) AS raised,
       count(*) FILTER (stands < was) AS lowered,
       avg(2 * (stands - was) / (abs(stands) + abs(was))) FILTER (stands <> was) AS mean_revision
FROM ends GROUP BY ALL
