-- Per site, day boundaries from a question to its accepted answer, where the
-- pointer names an answer of that question (smallest such id when several).
WITH q AS (
    SELECT archive_id, id, min(creation_date) AS qt FROM posts WHERE post_type_id = 1 GROUP BY ALL
), ans AS (
    SELECT archive_id, id AS aid, parent_id AS qid, min(creation_date) AS at2
    FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY ALL
), ptr AS (
    SELECT DISTINCT archive_id, id, accepted_answer_id FROM posts
    WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL
), acc AS (
    SELECT ptr.archive_id, ptr.id, arg_min(ans.at2, ans.aid) AS at2
    FROM ptr JOIN ans ON ans.archive_id = ptr.archive_id AND ans.aid = ptr.accepted_answer_id
                      AND ans.qid = ptr.id
    GROUP BY ptr.archive_id, ptr.id
), w AS (
    SELECT q.archive_id, date_diff('day', CAST(qt AS DATE), CAST(at2 AS DATE)) AS wait
    FROM q JOIN acc USING (archive_id, id)
)
SELECT archive_id, count(*) AS questions, CAST(max(wait) AS INTEGER) AS maximum_time_days,
       stddev_samp(wait) AS standard_deviation_days, avg(wait) AS mean_time_days
FROM w GROUP BY archive_id
