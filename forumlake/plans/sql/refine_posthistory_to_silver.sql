-- Silver posthistory: every row, without its free-text columns (revision_guid, text, user_display_name, comment).
SELECT id, post_history_type_id, post_id, creation_date, user_id, content_license, archive_id
FROM posthistory
