-- uses: subdivision_lines
SELECT DISTINCT id, name, is_part_of, type FROM subdivision_lines
