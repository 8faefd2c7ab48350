-- uses: city_lines
SELECT line_id, id, is_part_of FROM city_lines
