-- uses: subdivision_chains, sorted_subdivisions
WITH visits AS (
    SELECT w.ancestor_id AS id, row_number() OVER (ORDER BY s.position, w.distance DESC) AS visit
    FROM sorted_subdivisions s
    JOIN subdivision_chains c ON c.id = s.id AND NOT c.looped
    JOIN subdivision_ancestors w ON w.id = s.id
), emitted AS (
    SELECT id, row_number() OVER (ORDER BY min(visit)) AS position FROM visits GROUP BY id
)
SELECT * FROM chosen_subdivisions LEFT JOIN emitted USING (id)
