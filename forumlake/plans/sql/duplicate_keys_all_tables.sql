-- Per table and site: rows, distinct ids, ids on several rows and extra versions.
SELECT 'posts' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM posts x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM posts AS s GROUP BY archive_id
UNION ALL
SELECT 'users' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM users x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM users AS s GROUP BY archive_id
UNION ALL
SELECT 'comments' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM comments x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM comments AS s GROUP BY archive_id
UNION ALL
SELECT 'votes' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM votes x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM votes AS s GROUP BY archive_id
UNION ALL
SELECT 'badges' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM badges x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM badges AS s GROUP BY archive_id
UNION ALL
SELECT 'posthistory' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM posthistory x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM posthistory AS s GROUP BY archive_id
UNION ALL
SELECT 'postlinks' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM postlinks x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM postlinks AS s GROUP BY archive_id
UNION ALL
SELECT 'tags' AS table_name, archive_id, count(*) AS rows, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT 1 FROM tags x WHERE x.archive_id IS NOT DISTINCT FROM s.archive_id
                              AND x.id IS NOT NULL GROUP BY x.id HAVING count(*) >= 2)) AS repeated_ids,
       count(DISTINCT s) - count(DISTINCT id) AS extra_versions
FROM tags AS s GROUP BY archive_id
