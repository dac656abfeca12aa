-- Silver postlinks: every row, unchanged (empty drop list).
SELECT id, creation_date, post_id, related_post_id, link_type_id, archive_id
FROM postlinks
