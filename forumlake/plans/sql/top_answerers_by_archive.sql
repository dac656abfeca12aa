-- Per site, the 10 users with the most answers, with how many were accepted.
WITH a AS (
    SELECT DISTINCT archive_id, id, owner_user_id, parent_id FROM posts
    WHERE post_type_id = 2 AND owner_user_id IS NOT NULL
), acc AS (
    SELECT DISTINCT archive_id, id AS parent_id, accepted_answer_id AS id FROM posts
    WHERE post_type_id = 1 AND accepted_answer_id IS NOT NULL
), per_answer AS (
    SELECT a.archive_id, a.owner_user_id, a.id, max(CASE WHEN acc.id IS NOT NULL THEN 1 END) AS ok
    FROM a LEFT JOIN acc ON acc.archive_id = a.archive_id AND acc.parent_id = a.parent_id AND acc.id = a.id
    GROUP BY a.archive_id, a.owner_user_id, a.id
), u AS (
    SELECT archive_id, owner_user_id, count(*) AS answers, count(ok) AS accepted
    FROM per_answer GROUP BY archive_id, owner_user_id
)
SELECT archive_id, CAST(rank AS INTEGER) AS rank, owner_user_id, answers, accepted FROM (
    SELECT *, row_number() OVER (PARTITION BY archive_id ORDER BY answers DESC, owner_user_id) AS rank
    FROM u
) WHERE rank <= 10
