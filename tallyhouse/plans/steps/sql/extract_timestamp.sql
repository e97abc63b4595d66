-- uses: till_lines
SELECT file_name, line_no, event_time FROM till_lines
