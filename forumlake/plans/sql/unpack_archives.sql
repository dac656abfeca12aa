-- Per dump file: lines, UTF-8 bytes with a line feed after each line, first and last line number.
SELECT archive_name, member, count(*) AS lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM dump_rows
GROUP BY archive_name, member
