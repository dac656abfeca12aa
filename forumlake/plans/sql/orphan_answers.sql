-- Answers with no question row of their site at their parent id.
WITH a AS (
    SELECT archive_id, id, min(parent_id) AS parent_id
    FROM posts WHERE post_type_id = 2 GROUP BY archive_id, id
)
SELECT a.archive_id, a.id, a.parent_id
FROM a
WHERE NOT EXISTS (SELECT 1 FROM posts q WHERE q.post_type_id = 1
                  AND q.archive_id = a.archive_id AND q.id = a.parent_id)
