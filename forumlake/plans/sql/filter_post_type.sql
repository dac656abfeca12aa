-- Question rows.
SELECT * FROM posts WHERE post_type_id = 1
