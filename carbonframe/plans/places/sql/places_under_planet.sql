-- uses: countries_and_subdivisions
SELECT * REPLACE (if(type IN ('country', 'territory'), 'EARTH', is_part_of) AS is_part_of)
FROM countries_and_subdivisions
UNION ALL SELECT 'EARTH', 'Earth', NULL, 'planet', NULL, NULL
