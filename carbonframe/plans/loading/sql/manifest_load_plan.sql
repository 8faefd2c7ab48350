-- uses: table_files
WITH delivered AS (
    SELECT folder, file_name, count(*) AS lines FROM package_lines
    WHERE folder <> '' OR file_name <> 'manifest.txt' GROUP BY ALL
), ranked AS (
    SELECT folder, table_name || '.csv' AS file_name,
           (row_number() OVER (ORDER BY load_order))::INTEGER AS load_rank
    FROM table_files
)
SELECT folder, file_name,
       CASE WHEN lines IS NULL THEN 'missing_folder'
            WHEN folder_order IS NULL THEN 'unlisted_folder'
            WHEN load_rank IS NULL THEN 'not_a_table' ELSE 'load' END AS status,
       coalesce(lines, 0) AS line_count, load_rank
FROM delivered LEFT JOIN ranked USING (folder, file_name) FULL JOIN listed_folders USING (folder)
