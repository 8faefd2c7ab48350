-- uses: package_cells
SELECT folder, table_name, load_order, line_id, row_id AS id, bad_layout,
       count(rule) > 0 AS bad_value, (count(*) FILTER (rule = 'type'))::INTEGER AS invalid_fields,
       map_from_entries(list((column_name, value))) AS given,
       map_from_entries(list((column_name, CASE
           WHEN NOT is_named AND column_name LIKE '%ated_at' THEN '2025-07-01'
           WHEN rule IS NULL THEN bare END))) AS checked
FROM package_cells GROUP BY ALL
