-- uses: table_lines
WITH layouts AS (
    SELECT table_name, list(column_name) AS known,
           list(column_name) FILTER (required AND column_name NOT LIKE '%ated_at') AS needed
    FROM schema_columns GROUP BY ALL
), headers AS (
    SELECT *, [if(table_name = 'sector' AND name = 'parend_id', 'parent_id', name)
               FOR name IN fields] AS names
    FROM table_lines WHERE is_header
)
SELECT folder, table_name, load_order, fields AS header, names,
       [name FOR name IN names IF NOT list_contains(known, name)] AS unknown_names,
       [name FOR name IN needed IF NOT list_contains(names, name)] AS missing_names
FROM headers JOIN layouts USING (table_name)
