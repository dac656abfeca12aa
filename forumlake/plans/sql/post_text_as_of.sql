WITH r AS (
    SELECT archive_id, post_id, creation_date, text, (post_history_type_id - 1) % 3 AS part,
        row_number() OVER (PARTITION BY archive_id, post_id, (post_history_type_id - 1) % 3
                           ORDER BY creation_date DESC, id DESC) AS place
    FROM posthistory
    WHERE post_history_type_id BETWEEN 1 AND 9 AND text IS NOT NULL AND creation_date <= TIMESTAMP '2020-01-01')
SELECT archive_id, post_id,
    max(text) FILTER (part = 0 AND place = 1) AS title,
    max(text) FILTER (part = 1 AND place = 1) AS body,
    max(text) FILTER (part = 2 AND place = 1) AS tags,
    max(creation_date) AS revised_at
FROM r GROUP BY ALL
