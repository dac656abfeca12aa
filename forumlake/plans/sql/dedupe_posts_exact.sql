-- One row per distinct posts row.
SELECT DISTINCT * FROM posts
