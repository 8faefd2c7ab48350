SELECT 'actor' AS target, id AS value FROM actor
UNION ALL SELECT 'emissions', id FROM emissions
UNION ALL SELECT 'targets', id FROM targets
UNION ALL SELECT 'datasource', id FROM datasource
UNION ALL SELECT 'sector', id FROM sector
UNION ALL SELECT 'gwp', id FROM gwp
UNION ALL SELECT series, id FROM annual_series
