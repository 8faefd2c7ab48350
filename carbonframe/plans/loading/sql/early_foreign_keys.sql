-- uses: first_records
SELECT folder, table_name, line_id, row_id, column_name, 'foreign_key' AS rule, value
FROM package_cells LEFT JOIN first_records USING (target, value)
WHERE target <> table_name AND value IS NOT NULL
  AND (earliest IS NULL OR earliest > [load_order, line_id])
