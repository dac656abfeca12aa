-- Per weekday of the question, counted questions first answered within 60
-- minute boundaries (both times cut to the minute).
WITH q AS (
    SELECT archive_id, id, min(creation_date) AS qt
    FROM posts WHERE post_type_id = 1
    GROUP BY archive_id, id
    HAVING bool_or(coalesce(answer_count > 0, false))
), a AS (
    SELECT archive_id, parent_id AS id, min(creation_date) AS ft
    FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL
    GROUP BY archive_id, parent_id
)
SELECT dayname(qt) AS day_of_week,
       CAST(sum(CASE WHEN (epoch(date_trunc('minute', ft)) - epoch(date_trunc('minute', qt))) / 60 < 60
                     THEN 1 ELSE 0 END) AS BIGINT) AS nr_of_questions
FROM q JOIN a USING (archive_id, id)
GROUP BY day_of_week
ORDER BY nr_of_questions DESC
