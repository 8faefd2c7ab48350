-- uses: merge_city_release
WITH RECURSIVE retired AS (
    SELECT old_id, new_id FROM city_successors
    WHERE old_id IN (SELECT id FROM actor WHERE type = 'city')
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY decided_at DESC, ruling_id DESC) = 1
        AND status = 'confirmed'
), walks AS (
    SELECT old_id, new_id AS code, [old_id] AS seen FROM retired
    UNION ALL
    SELECT w.old_id, r.new_id, list_append(seen, code)
    FROM walks w JOIN retired r ON r.old_id = code WHERE NOT list_contains(seen, code)
), moves AS (
    SELECT old_id, code AS new_id, len(seen) AS links FROM walks
    WHERE code IN (SELECT id FROM merge_city_release EXCEPT SELECT old_id FROM retired)
), facts AS (
    SELECT 'emissions' AS table_name, id, actor_id,
           [year::VARCHAR, units, datasource_id, sector] AS figure FROM emissions
    UNION ALL SELECT series, id, actor_id, [year::VARCHAR, units, datasource_id] FROM annual_series
    UNION ALL SELECT 'targets', id, actor_id, [baseline_year, target_year]::VARCHAR[] FROM targets
)
SELECT table_name, id AS row_id, actor_id AS old_id, new_id,
       CASE WHEN new_id IS NULL THEN 'held'
            WHEN rank() OVER (PARTITION BY table_name, coalesce(new_id, actor_id), figure
                              ORDER BY coalesce(links, 0), actor_id) = 1 THEN 'moved'
            ELSE 'dropped' END AS action
FROM facts LEFT JOIN moves m ON m.old_id = actor_id
QUALIFY actor_id IN (SELECT r.old_id FROM retired r)
