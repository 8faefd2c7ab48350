SELECT trim(line_text, ' ') AS folder, row_number() OVER (ORDER BY min(line_id)) AS folder_order
FROM package_lines l
WHERE l.folder = '' AND file_name = 'manifest.txt' AND trim(line_text, ' ') <> ''
GROUP BY trim(line_text, ' ')
