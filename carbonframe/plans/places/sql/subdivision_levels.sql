-- uses: subdivision_lines
SELECT line_id, id, type FROM subdivision_lines
