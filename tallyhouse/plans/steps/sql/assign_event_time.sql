-- uses: till_lines
SELECT file_name, line_no, raw_line, coalesce(event_time, TIMESTAMP '2024-01-15 02:00:00') AS event_time FROM till_lines
