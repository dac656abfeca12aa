-- Per site: posts, posts with up/down votes, and posts whose current score
-- equals up votes minus down votes (vote copies once).
WITH cur AS (
    SELECT archive_id, id, score FROM (
        SELECT *, row_number() OVER (
            PARTITION BY archive_id, id
            ORDER BY last_activity_date DESC NULLS LAST, view_count DESC NULLS LAST,
                     score DESC NULLS LAST) AS rn
        FROM posts WHERE post_type_id IN (1, 2)) WHERE rn = 1
), t AS (
    SELECT archive_id, post_id AS id,
           count(*) FILTER (WHERE vote_type_id = 2) - count(*) FILTER (WHERE vote_type_id = 3) AS vs
    FROM (SELECT DISTINCT archive_id, id, post_id, vote_type_id FROM votes
          WHERE vote_type_id IN (2, 3))
    GROUP BY archive_id, post_id
)
SELECT cur.archive_id, count(*) AS posts, count(t.vs) AS voted,
       count(*) FILTER (WHERE coalesce(t.vs, 0) = cur.score) AS agree
FROM cur LEFT JOIN t ON t.archive_id = cur.archive_id AND t.id = cur.id
GROUP BY cur.archive_id
