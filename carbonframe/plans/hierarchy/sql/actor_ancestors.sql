WITH RECURSIVE walk AS (
    SELECT id, id AS ancestor_id, is_part_of AS next_id, [id] AS seen FROM actor
    UNION ALL
    SELECT w.id, p.id, p.is_part_of, list_append(w.seen, p.id)
    FROM walk w JOIN actor p ON p.id = w.next_id
    WHERE NOT list_contains(w.seen, p.id)
)
SELECT id, ancestor_id, (len(seen) - 1)::INTEGER AS distance FROM walk
