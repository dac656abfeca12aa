-- Per site and month: distinct questions, answers, comments and votes created.
WITH p AS (
    SELECT archive_id, id, post_type_id, min(date_trunc('month', CAST(creation_date AS DATE))) AS m
    FROM posts WHERE post_type_id IN (1, 2) GROUP BY archive_id, id, post_type_id
), qs AS (
    SELECT archive_id, m, count(*) AS n FROM p WHERE post_type_id = 1 GROUP BY ALL
), ans AS (
    SELECT archive_id, m, count(*) AS n FROM p WHERE post_type_id = 2 GROUP BY ALL
), c AS (
    SELECT archive_id, m, count(*) AS n FROM (
        SELECT archive_id, id, min(date_trunc('month', CAST(creation_date AS DATE))) AS m
        FROM comments GROUP BY ALL) GROUP BY ALL
), v AS (
    SELECT archive_id, m, count(*) AS n FROM (
        SELECT archive_id, id, min(date_trunc('month', CAST(creation_date AS DATE))) AS m
        FROM votes GROUP BY ALL) GROUP BY ALL
), k AS (
    SELECT archive_id, m FROM qs UNION SELECT archive_id, m FROM ans
    UNION SELECT archive_id, m FROM c UNION SELECT archive_id, m FROM v
)
SELECT k.archive_id, CAST(k.m AS DATE) AS month,
       CAST(coalesce(qs.n, 0) AS BIGINT) AS questions, CAST(coalesce(ans.n, 0) AS BIGINT) AS answers,
       CAST(coalesce(c.n, 0) AS BIGINT) AS comments, CAST(coalesce(v.n, 0) AS BIGINT) AS votes
FROM k
LEFT JOIN qs ON qs.archive_id IS NOT DISTINCT FROM k.archive_id AND qs.m = k.m
LEFT JOIN ans ON ans.archive_id IS NOT DISTINCT FROM k.archive_id AND ans.m = k.m
LEFT JOIN c ON c.archive_id IS NOT DISTINCT FROM k.archive_id AND c.m = k.m
LEFT JOIN v ON v.archive_id IS NOT DISTINCT FROM k.archive_id AND v.m = k.m
