-- Stored answer counters that are null or differ from the answers present.
WITH c AS (
    SELECT DISTINCT archive_id, id, answer_count FROM posts WHERE post_type_id = 1
), n AS (
    SELECT archive_id, parent_id AS id, count(DISTINCT id) AS counted
    FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY ALL
)
SELECT c.archive_id, c.id, c.answer_count, CAST(coalesce(n.counted, 0) AS BIGINT) AS counted
FROM c LEFT JOIN n USING (archive_id, id)
WHERE c.answer_count IS NULL OR c.answer_count <> coalesce(n.counted, 0)
