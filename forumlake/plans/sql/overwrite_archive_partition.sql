-- Posts of every site as written, except the busiest site, which keeps only its questions.
WITH s AS (
    SELECT archive_id FROM posts GROUP BY archive_id ORDER BY count(*) DESC, archive_id LIMIT 1
)
SELECT * FROM posts
WHERE archive_id IS DISTINCT FROM (SELECT archive_id FROM s) OR post_type_id = 1
