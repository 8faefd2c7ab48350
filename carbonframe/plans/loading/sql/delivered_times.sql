-- uses: package_cells
SELECT line_id, column_name, value, if(rule IS NULL, bare, NULL)::TIMESTAMP AS parsed
FROM package_cells
WHERE table_name IN ('datasource', 'emissions') AND column_type = 'timestamp' AND value IS NOT NULL
