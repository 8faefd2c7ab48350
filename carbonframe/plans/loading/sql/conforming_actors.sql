-- uses: actor_records, table_files
SELECT line_id, id, name, is_part_of, type, sovereign_code, datasource_id,
       CASE WHEN len(unknown_names) > 0 THEN 'unknown_column'
            WHEN bad_layout THEN 'surplus_fields' END AS layout_fault
FROM actor_records JOIN (SELECT load_order, unknown_names FROM table_files) USING (load_order)
