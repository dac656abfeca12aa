-- One row per post key: greatest last_activity_date, then view_count (null
-- lowest), then score, then the remaining columns in order.
SELECT id, post_type_id, accepted_answer_id, parent_id, creation_date, score, view_count, body,
       owner_user_id, owner_display_name, last_editor_user_id, last_edit_date, last_activity_date,
       title, tags, answer_count, comment_count, favorite_count, closed_date, community_owned_date,
       content_license, archive_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY archive_id, id
        ORDER BY last_activity_date DESC NULLS LAST, view_count DESC NULLS LAST,
                 score DESC NULLS LAST, post_type_id DESC NULLS LAST,
                 accepted_answer_id DESC NULLS LAST, parent_id DESC NULLS LAST,
                 creation_date DESC NULLS LAST, body DESC NULLS LAST,
                 owner_user_id DESC NULLS LAST, owner_display_name DESC NULLS LAST,
                 last_editor_user_id DESC NULLS LAST, last_edit_date DESC NULLS LAST,
                 title DESC NULLS LAST, tags DESC NULLS LAST, answer_count DESC NULLS LAST,
                 comment_count DESC NULLS LAST, favorite_count DESC NULLS LAST,
                 closed_date DESC NULLS LAST, community_owned_date DESC NULLS LAST,
                 content_license DESC NULLS LAST) AS rn
    FROM posts
) AS ranked
WHERE rn = 1
