-- uses: subdivision_lines
SELECT line_id, id, name FROM subdivision_lines
