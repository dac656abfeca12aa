-- Rows with a positive stored answer counter.
SELECT * FROM posts WHERE answer_count > 0
