-- Rows per table whose site name is not in the archives dimension.
WITH t AS (
    SELECT 'posts' AS table_name, archive_id FROM posts
    UNION ALL SELECT 'users', archive_id FROM users
    UNION ALL SELECT 'comments', archive_id FROM comments
    UNION ALL SELECT 'votes', archive_id FROM votes
    UNION ALL SELECT 'badges', archive_id FROM badges
    UNION ALL SELECT 'posthistory', archive_id FROM posthistory
    UNION ALL SELECT 'postlinks', archive_id FROM postlinks
    UNION ALL SELECT 'tags', archive_id FROM tags
)
SELECT table_name, archive_id, count(*) AS rows
FROM t
WHERE archive_id IS NULL OR archive_id NOT IN (SELECT archive_name FROM archives)
GROUP BY table_name, archive_id
