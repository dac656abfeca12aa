WITH asked AS (SELECT * FROM posts WHERE post_type_id = 1),
q AS (SELECT archive_id, id, min(creation_date) AS creation_date, max(view_count) AS view_count FROM asked GROUP BY ALL),
tag AS (
    SELECT archive_id, id, list_sort(list_distinct(list(t))) AS tags
    FROM (SELECT archive_id, id, unnest(regexp_split_to_array(tags, '[<>|]')) AS t FROM asked)
    WHERE t <> '' GROUP BY ALL)
SELECT q.archive_id, q.id, q.creation_date, q.view_count, coalesce(tag.tags, []) AS tags,
    (SELECT count(DISTINCT a.id) FROM posts a
     WHERE a.post_type_id = 2 AND a.archive_id = q.archive_id AND a.parent_id = q.id) AS answers,
    (SELECT min(a.creation_date) FROM posts a
     WHERE a.post_type_id = 2 AND a.archive_id = q.archive_id AND a.parent_id = q.id) AS first_answer_date,
    EXISTS (SELECT 1 FROM asked w JOIN posts a ON a.archive_id = w.archive_id AND a.id = w.accepted_answer_id
            WHERE a.post_type_id = 2 AND a.parent_id = w.id AND w.archive_id = q.archive_id AND w.id = q.id) AS has_accepted,
    (SELECT count(DISTINCT c.id) FROM comments c WHERE c.archive_id = q.archive_id AND c.post_id = q.id) AS comments,
    (SELECT count(DISTINCT v.id) FROM votes v
     WHERE v.vote_type_id = 2 AND v.archive_id = q.archive_id AND v.post_id = q.id) AS up_votes,
    (SELECT count(DISTINCT v.id) FROM votes v
     WHERE v.vote_type_id = 3 AND v.archive_id = q.archive_id AND v.post_id = q.id) AS down_votes
FROM q LEFT JOIN tag ON tag.archive_id IS NOT DISTINCT FROM q.archive_id AND tag.id IS NOT DISTINCT FROM q.id
