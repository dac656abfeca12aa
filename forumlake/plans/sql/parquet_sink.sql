-- Posts as written, read back.
SELECT * FROM posts
