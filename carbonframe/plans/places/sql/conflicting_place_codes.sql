-- uses: subdivision_lines, city_lines
SELECT list_name, id, count(*) AS line_count, count(DISTINCT coalesce(name, '')) AS names,
       count(DISTINCT coalesce(parent, '')) AS parents, count(DISTINCT file_no) AS files
FROM (
    SELECT 'city' AS list_name, id, name, subdiv AS parent, file_no FROM city_lines
    UNION ALL SELECT 'subdivision', id, name, is_part_of, 1 FROM subdivision_lines
)
GROUP BY ALL HAVING greatest(names, parents, files) > 1
