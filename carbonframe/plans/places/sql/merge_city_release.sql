-- uses: city_actors
WITH firsts AS (
    SELECT * FROM city_actors QUALIFY file_no = min(file_no) OVER (PARTITION BY id)
), released AS (
    SELECT * FROM firsts
    WHERE name <> 'null' AND id NOT IN (SELECT id FROM actor WHERE type <> 'city')
)
SELECT id, coalesce(r.name, s.name) AS name, coalesce(r.is_part_of, s.is_part_of) AS is_part_of,
       s.name AS old_name, s.is_part_of AS old_parent,
       CASE WHEN s.name IS NULL THEN 'added' WHEN r.name IS NULL THEN 'retired'
            WHEN r.name = s.name THEN if(r.is_part_of = s.is_part_of, 'unchanged', 'moved')
            ELSE if(r.is_part_of = s.is_part_of, 'renamed', 'renamed_moved') END AS action,
       if(action IN ('retired', 'unchanged'), s.updated_at, TIMESTAMPTZ '2025-07-01 00:00:00+00')
           AS updated_at
FROM released r FULL JOIN (SELECT * FROM actor WHERE type = 'city') s USING (id)
