-- uses: subdivision_lines
SELECT line_id, id, is_part_of FROM subdivision_lines
