-- uses: package_cells
SELECT folder, table_name, line_id, row_id, column_name, rule, value
FROM package_cells WHERE rule = 'required'
