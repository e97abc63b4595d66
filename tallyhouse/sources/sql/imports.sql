-- uses: source_lines
SELECT file_id, repo_name, file_path, line_no, name,
    CASE WHEN contains(name, '.') AND NOT regexp_matches(name, '^\.|[[:space:]]')
        THEN regexp_replace(name, '\.[^.]*$', '') END AS imported_package
FROM source_lines WHERE starts_with(line, 'import') AND name IS NOT NULL
