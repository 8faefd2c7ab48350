-- uses: actor_needs
WITH RECURSIVE reach AS (
    SELECT id, need FROM actor_needs
    UNION
    SELECT r.id, n.need FROM reach r JOIN actor_needs n ON n.id = r.need
)
SELECT * FROM reach
