-- Attribute names on row lines of any file, with the snake_case rule applied:
-- '_' before a capital that follows a non-capital, then lower case.
WITH l AS (
    SELECT trim(regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''), ' ') AS t
    FROM dump_rows
), a AS (
    SELECT DISTINCT unnest(regexp_extract_all(t, '([A-Za-z_:][-A-Za-z0-9_:.]*)="([^"]*)("|$)', 1)) AS attribute
    FROM l WHERE t LIKE '<row%'
)
SELECT attribute, lower(regexp_replace(attribute, '([^A-Z])([A-Z])', '\1_\2', 'g')) AS column_name
FROM a
