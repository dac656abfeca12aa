-- Silver votes: every row, unchanged (empty drop list).
SELECT id, post_id, vote_type_id, user_id, bounty_amount, creation_date, archive_id
FROM votes
