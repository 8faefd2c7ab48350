-- uses: city_lines, known_parents
WITH viable AS (
    SELECT line_id, CASE
        WHEN line_id > min(line_id) OVER (PARTITION BY id, file_no) THEN 'repeat_in_file'
        WHEN file_no > min(file_no) OVER (PARTITION BY id) THEN 'repeat_across_files'
        ELSE 'kept' END AS fate
    FROM city_lines WHERE is_part_of IN (SELECT id FROM known_parents)
), counted AS (
    SELECT nullif(l.country_code, '') AS country_code,
           coalesce(v.fate, if(c.id IS NULL, 'no_code', 'unknown_parent')) AS fate,
           count(*) AS line_count
    FROM locations_raw l LEFT JOIN city_lines c USING (line_id) LEFT JOIN viable v USING (line_id)
    GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY country_code) AS share FROM counted
