-- Silver badges: every row, unchanged (empty drop list).
SELECT id, user_id, name, date, class, tag_based, archive_id
FROM badges
