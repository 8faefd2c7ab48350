-- uses: package_records
SELECT *, given['name'] AS name, given['is_part_of'] AS is_part_of, given['type'] AS type,
       given['sovereign_code'] AS sovereign_code, given['datasource_id'] AS datasource_id
FROM package_records WHERE table_name = 'actor'
