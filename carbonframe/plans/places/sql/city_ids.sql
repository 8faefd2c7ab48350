-- uses: city_lines
SELECT line_id, id FROM city_lines
