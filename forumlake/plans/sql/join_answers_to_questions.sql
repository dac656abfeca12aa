-- Each answer row with the earliest time of its counted question.
WITH q AS (
    SELECT archive_id, id, min(creation_date) AS qt FROM posts WHERE answer_count > 0 GROUP BY ALL
)
SELECT a.archive_id, a.id AS answer_id, a.creation_date AS answer_time, q.qt AS question_time
FROM posts a JOIN q ON q.archive_id = a.archive_id AND q.id = a.parent_id
WHERE a.post_type_id = 2
