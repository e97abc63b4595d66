-- uses: source_lines
SELECT file_id, files.repo_name, count(*) FILTER (is_marker) AS help,
    last(name ORDER BY line_no) FILTER (starts_with(line, 'package')) AS package
FROM source_files AS files LEFT JOIN source_lines USING (file_id)
GROUP BY ALL
