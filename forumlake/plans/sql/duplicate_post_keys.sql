-- Post keys on two or more rows: row count and number of distinct whole rows.
SELECT archive_id, id, count(*) AS copies, count(DISTINCT p) AS versions
FROM posts AS p
GROUP BY archive_id, id
HAVING count(*) >= 2
