SELECT DISTINCT id, need
FROM (SELECT id, unnest([is_part_of, sovereign_code]) AS need FROM actor)
WHERE need <> id
