-- uses: package_cells
SELECT table_name AS target, value, min([load_order, line_id]) AS earliest
FROM package_cells WHERE column_name = 'id' AND value IS NOT NULL GROUP BY ALL
