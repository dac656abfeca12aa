-- Silver posts: every row, without its free-text columns (body, title, tags).
SELECT id, post_type_id, accepted_answer_id, parent_id, creation_date, score, view_count, owner_user_id, owner_display_name, last_editor_user_id, last_edit_date, last_activity_date, answer_count, comment_count, favorite_count, closed_date, community_owned_date, content_license, archive_id
FROM posts
