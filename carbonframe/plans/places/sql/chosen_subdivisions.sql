-- uses: subdivision_lines
SELECT id, name, is_part_of, type FROM subdivision_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY type, line_id) = 1
