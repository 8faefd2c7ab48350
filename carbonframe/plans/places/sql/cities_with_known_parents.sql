-- uses: city_parents, known_parents
SELECT * FROM city_parents WHERE is_part_of IN (SELECT id FROM known_parents)
