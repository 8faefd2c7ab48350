-- uses: city_lines
WITH lookup AS (
    SELECT * FROM city_lines WHERE local_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY file_no, line_id) = 1
)
SELECT a.id, coalesce(local_name, a.name) AS name, coalesce(local_name <> a.name, false) AS changed
FROM actor a LEFT JOIN lookup l ON l.id = a.id AND l.name = a.name
