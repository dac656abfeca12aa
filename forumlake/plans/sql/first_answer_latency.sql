-- Day boundaries from each counted question to its first answer, per question.
WITH q AS (
    SELECT archive_id, id, min(creation_date) AS qt
    FROM posts WHERE post_type_id = 1
    GROUP BY archive_id, id
    HAVING bool_or(coalesce(answer_count > 0, false))
), a AS (
    SELECT archive_id, parent_id AS id, min(creation_date) AS ft
    FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL
    GROUP BY archive_id, parent_id
), w AS (
    SELECT date_diff('day', CAST(qt AS DATE), CAST(ft AS DATE)) AS wait
    FROM q JOIN a USING (archive_id, id)
)
SELECT CAST(max(wait) AS INTEGER) AS maximum_time_days,
       stddev_samp(wait) AS standard_deviation_days,
       avg(wait) AS mean_time_days
FROM w
