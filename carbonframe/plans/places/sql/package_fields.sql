-- uses: countries_and_subdivisions
SELECT id, coalesce(name, '') AS name, coalesce(is_part_of, '') AS is_part_of, type,
       coalesce(sovereign_code, '') AS sovereign_code, datasource_id
FROM countries_and_subdivisions
