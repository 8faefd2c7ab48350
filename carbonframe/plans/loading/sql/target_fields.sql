-- uses: package_records
SELECT line_id, id, given['actor_id'] AS actor_id, given['target_type'] AS target_type,
       given['target_value'] AS target_value, given['baseline_year'] AS baseline_year,
       given['target_year'] AS target_year, given['url'] AS url,
       given['datasource_id'] AS datasource_id
FROM package_records WHERE table_name = 'targets'
