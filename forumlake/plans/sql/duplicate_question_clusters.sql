-- Clusters of posts joined by duplicate links (type 3) within a site, by
-- reachability: each post with the smallest post it reaches and how many it reaches.
WITH RECURSIVE e AS (
    SELECT archive_id, post_id AS a, related_post_id AS b FROM postlinks
    WHERE link_type_id = 3 AND post_id <> related_post_id
    UNION
    SELECT archive_id, related_post_id, post_id FROM postlinks
    WHERE link_type_id = 3 AND post_id <> related_post_id
), reach(archive_id, node, r) AS (
    SELECT archive_id, a, a FROM e
    UNION
    SELECT reach.archive_id, reach.node, e.b
    FROM reach JOIN e ON e.archive_id = reach.archive_id AND e.a = reach.r
)
SELECT archive_id, node AS post_id, min(r) AS cluster_id, count(DISTINCT r) AS cluster_size
FROM reach
GROUP BY archive_id, node
