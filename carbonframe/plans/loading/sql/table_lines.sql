-- uses: listed_folders, schema_columns
SELECT folder, table_name, (folder_order * 11 + table_order)::INTEGER AS load_order, line_id,
       line_text, line_id = min(line_id) OVER (PARTITION BY folder, file_name) AS is_header,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM package_lines
JOIN listed_folders USING (folder)
JOIN (SELECT DISTINCT table_order, table_name FROM schema_columns)
    ON file_name = table_name || '.csv'
