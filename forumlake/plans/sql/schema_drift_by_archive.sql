-- Per file kind and attribute: sites whose file of that kind has it, of all
-- sites with row lines in such a file.
WITH l AS (
    SELECT archive_name, member,
           trim(regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''), ' ') AS t
    FROM dump_rows
), r AS (
    SELECT * FROM l WHERE t LIKE '<row%'
), a AS (
    SELECT DISTINCT member, archive_name,
           unnest(regexp_extract_all(t, '([A-Za-z_:][-A-Za-z0-9_:.]*)="([^"]*)("|$)', 1)) AS attribute
    FROM r
), tot AS (
    SELECT member, count(DISTINCT archive_name) AS archives_total FROM r GROUP BY member
)
SELECT a.member, a.attribute, count(*) AS archives, tot.archives_total
FROM a JOIN tot USING (member)
GROUP BY a.member, a.attribute, tot.archives_total
