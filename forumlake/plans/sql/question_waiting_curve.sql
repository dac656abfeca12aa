WITH q AS (SELECT archive_id, id, min(creation_date)::date AS asked FROM posts WHERE post_type_id = 1 GROUP BY ALL),
a AS (SELECT archive_id, parent_id AS id, min(creation_date)::date AS replied FROM posts WHERE post_type_id = 2 GROUP BY ALL),
l AS (SELECT archive_id, max(creation_date)::date AS latest FROM posts GROUP BY ALL),
w AS (
    SELECT q.archive_id, replied IS NOT NULL AS done, greatest(coalesce(replied, latest) - asked, 0) AS days
    FROM q JOIN l USING (archive_id) LEFT JOIN a USING (archive_id, id)),
d AS (SELECT archive_id, days, count(*) AS answered FROM w WHERE done GROUP BY ALL),
r AS (SELECT d.*, (SELECT count(*) FROM w WHERE w.archive_id = d.archive_id AND w.days >= d.days) AS at_risk FROM d)
SELECT archive_id, days::int AS days, at_risk, answered,
    (SELECT product(1 - e.answered / e.at_risk) FROM r e WHERE e.archive_id = r.archive_id AND e.days <= r.days) AS waiting_share
FROM r
