-- First-answer latency of counted questions per site and tag.
WITH q AS (
    SELECT archive_id, id, min(creation_date) AS qt
    FROM posts WHERE post_type_id = 1
    GROUP BY archive_id, id
    HAVING bool_or(coalesce(answer_count > 0, false))
), a AS (
    SELECT archive_id, parent_id AS id, min(creation_date) AS ft
    FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL
    GROUP BY archive_id, parent_id
), t AS (
    SELECT DISTINCT archive_id, id, tag
    FROM (SELECT archive_id, id, unnest(regexp_split_to_array(tags, '[<>|]')) AS tag
          FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL)
    WHERE tag <> ''
), w AS (
    SELECT archive_id, id, date_diff('day', CAST(qt AS DATE), CAST(ft AS DATE)) AS wait
    FROM q JOIN a USING (archive_id, id)
)
SELECT archive_id, tag, count(*) AS questions, CAST(max(wait) AS INTEGER) AS maximum_time_days,
       stddev_samp(wait) AS standard_deviation_days, avg(wait) AS mean_time_days
FROM w JOIN t USING (archive_id, id)
GROUP BY archive_id, tag
