-- Per site and tag: distinct questions with the tag and those with an answer row.
WITH t AS (
    SELECT DISTINCT archive_id, id, tag
    FROM (SELECT archive_id, id, unnest(regexp_split_to_array(tags, '[<>|]')) AS tag
          FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL)
    WHERE tag <> ''
), ans AS (
    SELECT DISTINCT archive_id, parent_id AS id FROM posts WHERE post_type_id = 2
), c AS (
    SELECT t.archive_id, t.tag, count(*) AS questions, count(ans.id) AS answered
    FROM t LEFT JOIN ans USING (archive_id, id)
    GROUP BY t.archive_id, t.tag
)
SELECT archive_id, tag, questions, answered,
       CAST((answered * 20000 + questions) // (2 * questions) AS DOUBLE) / 100 AS answered_percentage
FROM c
