-- Rows referring to a post or user id absent from its site, per column and site.
WITH r AS (
    SELECT 'comments' AS table_name, 'post_id' AS column_name, archive_id, post_id AS ref, 'p' AS target FROM comments
    UNION ALL SELECT 'votes', 'post_id', archive_id, post_id, 'p' FROM votes
    UNION ALL SELECT 'posthistory', 'post_id', archive_id, post_id, 'p' FROM posthistory
    UNION ALL SELECT 'postlinks', 'post_id', archive_id, post_id, 'p' FROM postlinks
    UNION ALL SELECT 'postlinks', 'related_post_id', archive_id, related_post_id, 'p' FROM postlinks
    UNION ALL SELECT 'badges', 'user_id', archive_id, user_id, 'u' FROM badges
    UNION ALL SELECT 'comments', 'user_id', archive_id, user_id, 'u' FROM comments
    UNION ALL SELECT 'votes', 'user_id', archive_id, user_id, 'u' FROM votes
    UNION ALL SELECT 'posthistory', 'user_id', archive_id, user_id, 'u' FROM posthistory
    UNION ALL SELECT 'posts', 'owner_user_id', archive_id, owner_user_id, 'u' FROM posts
), k AS (
    SELECT DISTINCT 'p' AS target, archive_id, id FROM posts
    UNION ALL SELECT DISTINCT 'u', archive_id, id FROM users
)
SELECT table_name, column_name, archive_id, count(*) AS rows
FROM r
WHERE ref IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.target = r.target AND k.archive_id = r.archive_id
                  AND k.id = r.ref)
GROUP BY table_name, column_name, archive_id
