-- Rows appended per warehouse table and site key (null for unknown sites).
SELECT 'posts' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM posts AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
UNION ALL
SELECT 'users' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM users AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
UNION ALL
SELECT 'comments' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM comments AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
UNION ALL
SELECT 'posthistory' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM posthistory AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
UNION ALL
SELECT 'badges' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM badges AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
UNION ALL
SELECT 'votes' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM votes AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
UNION ALL
SELECT 'postlinks' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM postlinks AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
UNION ALL
SELECT 'tags' AS table_name, CAST(a.archive_id AS BIGINT) AS archive_id, count(*) AS rows
FROM tags AS x LEFT JOIN archives AS a ON a.archive_name = x.archive_id
GROUP BY a.archive_id
