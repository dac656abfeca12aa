-- first_answer_latency per site over waits below the site's mean + 2 sample deviations.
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
), s AS (
    SELECT archive_id, avg(wait) AS m, stddev_samp(wait) AS sd FROM w GROUP BY archive_id
)
SELECT archive_id, count(*) AS questions, CAST(max(wait) AS INTEGER) AS maximum_time_days,
       stddev_samp(wait) AS standard_deviation_days, avg(wait) AS mean_time_days
FROM w JOIN s USING (archive_id)
WHERE s.sd IS NULL OR s.sd = 0 OR w.wait < s.m + 2 * s.sd
GROUP BY archive_id
