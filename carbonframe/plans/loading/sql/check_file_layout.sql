-- uses: table_files
SELECT f.folder, f.table_name,
       coalesce(array_to_string(list_sort(unknown_names), ','), '') AS unknown_columns,
       coalesce(array_to_string(list_sort(missing_names), ','), '') AS missing_required,
       count(*) FILTER (NOT is_header AND line_text <> '') AS records,
       count(*) FILTER (line_text <> '' AND len(fields) < len(names)) AS short_records,
       count(*) FILTER (len(fields) > len(names)) AS long_records,
       count(*) FILTER (NOT is_header AND line_text = '') AS empty_lines
FROM table_files f JOIN table_lines USING (load_order) GROUP BY ALL
