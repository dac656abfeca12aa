-- Counted questions, first answer and midnights between them.
WITH q AS (
    SELECT archive_id, id, min(creation_date) AS question_time
    FROM posts WHERE post_type_id = 1
    GROUP BY archive_id, id
    HAVING bool_or(coalesce(answer_count > 0, false))
), a AS (
    SELECT archive_id, parent_id AS id, min(creation_date) AS first_answer_time
    FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL
    GROUP BY archive_id, parent_id
)
SELECT archive_id, id, question_time, first_answer_time,
       CAST(date_diff('day', CAST(question_time AS DATE), CAST(first_answer_time AS DATE)) AS INTEGER) AS days
FROM q JOIN a USING (archive_id, id)
