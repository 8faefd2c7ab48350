-- uses: table_files
WITH cells AS (
    SELECT l.folder, l.load_order, line_id, c.*, list_contains(names, column_name) AS is_named,
           len(unknown_names) > 0 OR len(fields) > len(names) AS bad_layout,
           nullif(nullif(fields[list_position(names, 'id')], ''), 'null') AS row_id,
           nullif(nullif(fields[list_position(names, column_name)], ''), 'null') AS value
    FROM table_lines l
    JOIN table_files f USING (load_order)
    JOIN schema_columns c ON c.table_name = l.table_name
    WHERE NOT is_header AND line_text <> ''
), trimmed AS (
    SELECT *, trim(value, ' ') AS bare FROM cells
)
SELECT *, CASE
    WHEN value IS NULL THEN
        if(required AND (is_named OR column_name NOT LIKE '%ated_at'), 'required', NULL)
    WHEN NOT CASE column_type
        WHEN 'int' THEN bare SIMILAR TO '[+-]?\d+' AND try_cast(bare AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN bare SIMILAR TO '[+-]?\d+' AND try_cast(bare AS BIGINT) IS NOT NULL
        WHEN 'double' THEN bare SIMILAR TO '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN'
        WHEN 'timestamp' THEN bare SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d)?'
            AND bare >= '0001' AND try_cast(bare AS TIMESTAMP) IS NOT NULL
    END THEN 'type'
    WHEN column_name = 'type'
         AND value NOT IN ('planet', 'country', 'territory', 'adm1', 'adm2', 'city') THEN 'enum'
    WHEN column_name = 'target_type'
         AND value NOT IN ('absolute_reduction', 'absolute reduction') THEN 'enum'
END AS rule
FROM trimmed
