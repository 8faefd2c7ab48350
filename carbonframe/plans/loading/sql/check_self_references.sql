-- uses: first_records
SELECT line_id, table_name, row_id, column_name, value,
       CASE WHEN value = row_id THEN 'self' WHEN earliest IS NULL THEN 'missing'
            WHEN earliest > [load_order, line_id] THEN 'later' END AS fault
FROM package_cells LEFT JOIN first_records USING (target, value)
WHERE target = table_name AND value IS NOT NULL AND fault IS NOT NULL
