-- Per site and weekday: counted questions and those first answered within 60 minute boundaries.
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
    SELECT archive_id, id, qt, ft, date_diff('day', CAST(qt AS DATE), CAST(ft AS DATE)) AS wait
    FROM q JOIN a USING (archive_id, id)
)
SELECT archive_id, dayname(qt) AS day_of_week, count(*) AS questions,
       CAST(sum(CASE WHEN (epoch(date_trunc('minute', ft)) - epoch(date_trunc('minute', qt))) / 60 < 60
                     THEN 1 ELSE 0 END) AS BIGINT) AS nr_of_questions
FROM w GROUP BY archive_id, day_of_week
