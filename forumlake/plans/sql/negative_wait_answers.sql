-- Answers dated before their question, with the wait in whole seconds toward zero.
WITH a AS (
    SELECT archive_id, id, min(parent_id) AS parent_id, min(creation_date) AS at2
    FROM posts WHERE post_type_id = 2 GROUP BY archive_id, id
), q AS (
    SELECT archive_id, id, min(creation_date) AS qt FROM posts WHERE post_type_id = 1 GROUP BY ALL
)
SELECT a.archive_id, a.id, a.parent_id,
       CAST(trunc((epoch_us(a.at2) - epoch_us(q.qt)) / 1000000.0) AS BIGINT) AS wait_seconds
FROM a JOIN q ON q.archive_id = a.archive_id AND q.id = a.parent_id
WHERE a.at2 < q.qt
