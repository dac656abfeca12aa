-- Posts of every site, stacked by column name.
SELECT * FROM posts
