-- uses: source_lines
SELECT file_id, line_no, line FROM source_lines
