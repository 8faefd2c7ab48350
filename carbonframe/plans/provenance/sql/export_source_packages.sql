WITH stored AS (
    SELECT datasource_id, 'actor' AS table_name, created_at, 0::DOUBLE AS number,
           concat(id, name, is_part_of, type, sovereign_code, datasource_id) AS text
    FROM actor
    UNION ALL SELECT datasource_id, 'emissions', created_at, e.emissions,
                     concat(id, actor_id, sector, units, datasource_id) FROM emissions e
    UNION ALL SELECT datasource_id, series, created_at, amount,
                     concat(id, actor_id, units, datasource_id) FROM annual_series
    UNION ALL SELECT datasource_id, 'targets', created_at, target_value,
                     concat(id, actor_id, target_type, url, datasource_id) FROM targets
)
SELECT datasource_id, table_name, count(*) AS row_count, sum(length(text))::BIGINT AS text_length,
       sum(if(isfinite(number), abs(number), 0)) AS magnitude, max(created_at) AS last_created
FROM stored GROUP BY ALL
