-- Distinct questions by weekday and hour of their earliest creation time.
WITH q AS (
    SELECT archive_id, id, min(creation_date) AS qt FROM posts WHERE post_type_id = 1 GROUP BY ALL
)
SELECT dayname(qt) AS day_of_week, CAST(hour(qt) AS INTEGER) AS hour, count(*) AS questions
FROM q GROUP BY 1, 2
