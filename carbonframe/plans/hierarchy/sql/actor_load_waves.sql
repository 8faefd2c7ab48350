-- uses: actor_needs, actor_reach
WITH RECURSIVE judged AS (
    SELECT id, CASE
        WHEN id IN (SELECT id FROM actor_reach WHERE need NOT IN (SELECT id FROM actor))
            THEN 'unknown'
        WHEN id IN (SELECT r.id FROM actor_reach r JOIN actor_reach l ON l.id = r.need
                    WHERE l.id = l.need)
            THEN 'loop'
    END AS blocked_by
    FROM actor
), free_actors AS (
    SELECT id FROM judged WHERE blocked_by IS NULL
), chains AS (
    SELECT id, 0 AS steps FROM free_actors WHERE id NOT IN (SELECT id FROM actor_needs)
    UNION
    SELECT n.id, c.steps + 1
    FROM chains c JOIN actor_needs n ON n.need = c.id JOIN free_actors f ON f.id = n.id
)
SELECT id, max(steps) AS wave, blocked_by FROM judged LEFT JOIN chains USING (id) GROUP BY ALL
