-- uses: first_records, stored_keys
SELECT table_name, column_name, value, count(*) AS records, min(line_id) AS first_line_id
FROM package_cells
ANTI JOIN first_records USING (target, value)
ANTI JOIN stored_keys USING (target, value)
WHERE target <> table_name AND value IS NOT NULL GROUP BY ALL
