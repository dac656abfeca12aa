-- Silver tags: every row, unchanged (empty drop list).
SELECT id, tag_name, count, excerpt_post_id, wiki_post_id, is_moderator_only, is_required, archive_id
FROM tags
