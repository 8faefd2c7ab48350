-- uses: package_cells, stored_keys
SELECT table_name, row_id, count(*) AS records, count(DISTINCT folder) AS files,
       arg_min(folder, load_order) AS first_folder, s.value IS NOT NULL AS already_stored
FROM package_cells c LEFT JOIN stored_keys s ON s.target = c.table_name AND s.value = c.row_id
WHERE column_name = 'id' AND row_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1 OR already_stored
