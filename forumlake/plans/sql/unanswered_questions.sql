-- Questions with no answer row, with their earliest creation time.
SELECT q.archive_id, q.id, min(q.creation_date) AS creation_date
FROM posts q
WHERE q.post_type_id = 1
  AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.post_type_id = 2
                  AND a.archive_id = q.archive_id AND a.parent_id = q.id)
GROUP BY q.archive_id, q.id
