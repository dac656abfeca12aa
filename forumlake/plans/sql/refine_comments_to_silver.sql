-- Silver comments: every row, without its free-text columns (text, user_display_name).
SELECT id, post_id, score, creation_date, user_id, content_license, archive_id
FROM comments
