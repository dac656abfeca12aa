-- Silver posts with the site name replaced by its warehouse key (null when unknown).
SELECT p.id, p.post_type_id, p.accepted_answer_id, p.parent_id, p.creation_date, p.score, p.view_count, p.owner_user_id, p.owner_display_name, p.last_editor_user_id, p.last_edit_date, p.last_activity_date, p.answer_count, p.comment_count, p.favorite_count, p.closed_date, p.community_owned_date, p.content_license, CAST(a.archive_id AS BIGINT) AS archive_id
FROM posts AS p LEFT JOIN archives AS a ON a.archive_name = p.archive_id
