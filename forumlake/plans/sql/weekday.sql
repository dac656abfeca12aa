-- Questions with the weekday number (Sunday 1) and name of their earliest time.
SELECT archive_id, id, min(creation_date) AS question_time,
       CAST(dayofweek(min(creation_date)) + 1 AS INTEGER) AS weekday_number,
       dayname(min(creation_date)) AS weekday_name
FROM posts WHERE post_type_id = 1 GROUP BY archive_id, id
