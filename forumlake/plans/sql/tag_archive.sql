-- Every dump line with its site and file; a byte-order mark opening a file is not kept.
SELECT archive_name, member,
       CASE WHEN line_no = min(line_no) OVER (PARTITION BY archive_name, member)
            THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
FROM dump_rows
