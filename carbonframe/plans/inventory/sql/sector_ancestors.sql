WITH RECURSIVE walk AS (
    SELECT id, id AS ancestor_id, parent_id FROM sector
    UNION
    SELECT w.id, p.id, p.parent_id FROM walk w JOIN sector p ON p.id = w.parent_id
)
SELECT id, ancestor_id FROM walk
