-- uses: city_lines
SELECT file_no, line_id, name FROM city_lines
