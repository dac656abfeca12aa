-- Question rows with a positive stored counter and with an accepted answer,
-- counted and as percentages rounded half away from zero (exact integers).
WITH s AS (
    SELECT sum(CASE WHEN answer_count > 0 THEN 1 ELSE 0 END) AS answered,
           sum(CASE WHEN accepted_answer_id IS NOT NULL THEN 1 ELSE 0 END) AS accepted,
           count(*) AS total,
           count(id) AS ids
    FROM posts
    WHERE post_type_id = 1
)
SELECT CAST(answered AS BIGINT) AS posts_answered,
       CAST(accepted AS BIGINT) AS posts_answered_accepted,
       CAST(total AS BIGINT) AS posts_total,
       CASE WHEN ids > 0 THEN CAST((answered * 20000 + ids) // (2 * ids) AS DOUBLE) / 100 END
           AS posts_answered_percentage,
       CASE WHEN ids > 0 THEN CAST((accepted * 20000 + ids) // (2 * ids) AS DOUBLE) / 100 END
           AS posts_accepted_answer_percentage
FROM s
