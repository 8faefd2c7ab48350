-- uses: audit_times
SELECT line_id, folder, id, given['actor_id'] AS actor_id, checked['year']::INTEGER AS year,
       given['sector'] AS sector, checked['emissions']::DOUBLE AS emissions,
       given['units'] AS units, given['datasource_id'] AS datasource_id, created_at, updated_at,
       invalid_fields
FROM package_records JOIN audit_times USING (line_id) WHERE NOT bad_layout
