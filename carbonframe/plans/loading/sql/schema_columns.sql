WITH tables(table_order, table_name, own_columns) AS (VALUES
    (0, 'datasource', 'name publisher? published_date? version? url?'),
    (1, 'gas', 'name'),
    (2, 'actor', 'name is_part_of? type sovereign_code? datasource_id?'),
    (3, 'gwp', 'name gwp100 gas_id datasource_id?'),
    (4, 'emissionstotalexlulucf', 'actor_id year emissions units datasource_id'),
    (5, 'energyconsumption', 'year actor_id consumption datasource_id'),
    (6, 'gdp', 'year actor_id gdp datasource_id'),
    (7, 'population', 'year actor_id population datasource_id'),
    (8, 'sector', 'name parent_id? level description? datasource_id?'),
    (9, 'targets', 'actor_id target_type target_value baseline_year target_year url datasource_id'),
    (10, 'emissions', 'actor_id year sector emissions units datasource_id')
), entries AS (
    SELECT *, unnest(string_split(own_columns || ' id created_at updated_at', ' ')) AS entry
    FROM tables
)
SELECT table_order, table_name, rtrim(entry, '?') AS column_name, entry NOT LIKE '%?' AS required,
       CASE WHEN column_name LIKE '%year' THEN 'int'
            WHEN column_name = 'population' THEN 'bigint'
            WHEN column_name IN ('gwp100', 'emissions', 'consumption', 'gdp', 'target_value')
                THEN 'double'
            WHEN column_name IN ('published_date', 'created_at', 'updated_at') THEN 'timestamp'
       END AS column_type,
       CASE WHEN column_name IN ('actor_id', 'is_part_of', 'sovereign_code') THEN 'actor'
            WHEN column_name IN ('sector', 'parent_id') THEN 'sector'
            WHEN column_name = 'datasource_id' THEN 'datasource'
            WHEN column_name = 'gas_id' THEN 'gas'
       END AS target
FROM entries
