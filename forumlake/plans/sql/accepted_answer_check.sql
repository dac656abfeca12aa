-- Accepted-answer pointers that name no answer of their own question.
SELECT DISTINCT q.archive_id, q.id, q.accepted_answer_id
FROM posts q
WHERE q.post_type_id = 1 AND q.accepted_answer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM posts a WHERE a.post_type_id = 2 AND a.archive_id = q.archive_id
                  AND a.id = q.accepted_answer_id AND a.parent_id = q.id)
