WITH c AS (
    SELECT archive_id, owner_user_id AS u, date_trunc('month', creation_date)::date AS m FROM posts
    UNION SELECT archive_id, user_id, date_trunc('month', creation_date)::date FROM comments),
f AS (SELECT archive_id, u, m, min(m) OVER (PARTITION BY archive_id, u) AS cohort_month FROM c WHERE u <> -1 AND m IS NOT NULL),
n AS (SELECT archive_id, cohort_month, count(DISTINCT u) AS cohort_users FROM f GROUP BY ALL)
SELECT f.archive_id, f.cohort_month, date_diff('month', f.cohort_month, m)::int AS months_later,
    count(*) AS active_users, any_value(cohort_users) AS cohort_users
FROM f JOIN n ON n.archive_id IS NOT DISTINCT FROM f.archive_id AND n.cohort_month = f.cohort_month
GROUP BY f.archive_id, f.cohort_month, m
