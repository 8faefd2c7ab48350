-- uses: package_records
SELECT load_order, folder, table_name, line_id, id FROM package_records
