-- Silver users: every row, without its free-text columns (about_me, location, profile_image_url, website_url).
SELECT id, reputation, creation_date, display_name, last_access_date, views, up_votes, down_votes, account_id, archive_id
FROM users
