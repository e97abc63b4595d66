-- uses: imports, file_facts
SELECT file_id, line_no, package, if(contains(line, 'FIXME'), 'FIXME', 'TODO') AS marker,
    regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line_text, importing_files
FROM source_lines JOIN file_facts USING (file_id)
JOIN (
    SELECT imported_package, count(DISTINCT file_id) AS importing_files
    FROM imports JOIN file_facts USING (file_id) WHERE package IS DISTINCT FROM imported_package GROUP BY ALL
) ON imported_package = package
WHERE is_marker
