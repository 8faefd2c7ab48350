-- uses: package_cells
SELECT line_id, table_name, row_id, column_name, rule, value
FROM package_cells WHERE rule IS NOT NULL
