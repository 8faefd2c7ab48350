-- uses: first_records
SELECT folder, table_name, line_id, row_id, column_name, 'primary_key' AS rule, c.value
FROM package_cells c JOIN first_records f ON f.target = c.table_name AND f.value = c.value
WHERE column_name = 'id' AND earliest < [load_order, line_id]
