-- uses: actor_reach
WITH citing AS (
    SELECT id FROM actor WHERE datasource_id = 'torkel:ledger'
), removed AS (
    SELECT id FROM citing UNION SELECT id FROM actor_reach WHERE need IN (SELECT id FROM citing)
), stored AS (
    SELECT 'actor' AS table_name, id, id AS actor_id, datasource_id FROM actor
    UNION ALL SELECT 'emissions', id, actor_id, datasource_id FROM emissions
    UNION ALL SELECT series, id, actor_id, datasource_id FROM annual_series
    UNION ALL SELECT 'targets', id, actor_id, datasource_id FROM targets
)
SELECT table_name, id AS row_id, if(datasource_id = 'torkel:ledger', 'source', 'actor') AS cause
FROM stored WHERE datasource_id = 'torkel:ledger' OR actor_id IN (SELECT id FROM removed)
