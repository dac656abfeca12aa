-- Questions by the number of distinct answer ids they have in the table.
WITH q AS (
    SELECT DISTINCT archive_id, id FROM posts WHERE post_type_id = 1
), n AS (
    SELECT q.archive_id, q.id, count(DISTINCT a.id) AS answers
    FROM q LEFT JOIN posts a
      ON a.post_type_id = 2 AND a.archive_id = q.archive_id AND a.parent_id = q.id
    GROUP BY q.archive_id, q.id
)
SELECT CAST(answers AS BIGINT) AS answers, count(*) AS questions FROM n GROUP BY answers
