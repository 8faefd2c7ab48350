-- uses: city_lines, known_parents
WITH angles AS (
    SELECT line_id, coordinates AS c,
           try_cast(c[1:2] AS INTEGER) + try_cast(c[3:4] AS INTEGER) / 60 AS up,
           try_cast(c[7:9] AS INTEGER) + try_cast(c[10:11] AS INTEGER) / 60 AS along
    FROM locations_raw
    WHERE coordinates SIMILAR TO '[0-9]{2}[0-5][0-9][NS] [0-9]{3}[0-5][0-9][EW]'
), lines AS (
    SELECT l.*, country_code, is_part_of IN (SELECT id FROM known_parents) AS is_known,
           radians(if(c[5] = 'S', -up, up)) AS lat, radians(if(c[12] = 'W', -along, along)) AS lon
    FROM city_lines l JOIN locations_raw USING (line_id)
    LEFT JOIN (SELECT * FROM angles WHERE up <= 90 AND along <= 180) USING (line_id)
), kept AS (
    SELECT * FROM lines WHERE is_known
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, line_id) = 1
)
SELECT l.line_id, l.id, a.id AS neighbour_id, a.is_part_of AS proposed_parent,
       if(a.id IS NULL, NULL, round(2 * 6371000 * asin(least(1, sqrt(
           sin((a.lat - l.lat) / 2) ** 2 + cos(a.lat) * cos(l.lat) * sin((a.lon - l.lon) / 2) ** 2
       )))))::BIGINT AS metres
FROM lines l
LEFT JOIN (SELECT * FROM kept WHERE subdiv <> '' AND lat IS NOT NULL) a
    ON a.country_code = if(l.lat IS NULL, NULL, l.country_code)
WHERE l.id NOT IN (SELECT id FROM kept)
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY metres, a.id) = 1
