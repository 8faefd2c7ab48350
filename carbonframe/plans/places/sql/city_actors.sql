-- uses: city_lines, known_parents
SELECT file_no, id, name, is_part_of, 'city' AS type, 'codebook:locations' AS datasource_id
FROM city_lines WHERE is_part_of IN (SELECT id FROM known_parents)
QUALIFY row_number() OVER (PARTITION BY file_no, id ORDER BY line_id) = 1
