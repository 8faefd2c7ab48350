WITH cited AS (
    SELECT datasource_id, 'actor' AS table_name, NULL AS actor_id, created_at FROM actor
    UNION ALL SELECT datasource_id, 'emissions', actor_id, created_at FROM emissions
    UNION ALL SELECT datasource_id, 'targets', actor_id, created_at FROM targets
    UNION ALL SELECT datasource_id, 'sector', NULL, created_at FROM sector
    UNION ALL SELECT datasource_id, 'gwp', NULL, created_at FROM gwp
    UNION ALL SELECT datasource_id, series, actor_id, created_at FROM annual_series
)
SELECT coalesce(c.datasource_id, d.id) AS datasource_id, table_name, d.id IS NOT NULL AS registered,
       publisher, count(table_name) AS row_count, count(DISTINCT actor_id) AS actors,
       min(c.created_at) AS first_loaded, max(c.created_at) AS last_loaded
FROM cited c FULL JOIN datasource d ON d.id = c.datasource_id GROUP BY ALL
