-- uses: stored_keys
WITH cells(table_name, column_name, value, target) AS (
    SELECT 'actor', 'is_part_of', is_part_of, 'actor' FROM actor
    UNION ALL SELECT 'actor', 'sovereign_code', sovereign_code, 'actor' FROM actor
    UNION ALL SELECT 'actor', 'datasource_id', datasource_id, 'datasource' FROM actor
    UNION ALL SELECT 'sector', 'parent_id', parent_id, 'sector' FROM sector
    UNION ALL SELECT 'sector', 'datasource_id', datasource_id, 'datasource' FROM sector
    UNION ALL SELECT 'gwp', 'datasource_id', datasource_id, 'datasource' FROM gwp
    UNION ALL SELECT 'targets', 'actor_id', actor_id, 'actor' FROM targets
    UNION ALL SELECT 'targets', 'datasource_id', datasource_id, 'datasource' FROM targets
    UNION ALL SELECT 'emissions', 'actor_id', actor_id, 'actor' FROM emissions
    UNION ALL SELECT 'emissions', 'sector', sector, 'sector' FROM emissions
    UNION ALL SELECT 'emissions', 'datasource_id', datasource_id, 'datasource' FROM emissions
    UNION ALL SELECT series, 'actor_id', actor_id, 'actor' FROM annual_series
    UNION ALL SELECT series, 'datasource_id', datasource_id, 'datasource' FROM annual_series
)
SELECT table_name, column_name, value, count(*) AS row_count
FROM cells ANTI JOIN stored_keys USING (target, value) WHERE value IS NOT NULL GROUP BY ALL
