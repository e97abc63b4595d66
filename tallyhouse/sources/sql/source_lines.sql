SELECT file_id, repo_name, file_path, line_no::INTEGER AS line_no, line,
    contains(line, 'TODO') OR contains(line, 'FIXME') AS is_marker,
    regexp_replace(nullif(regexp_extract(line, '^(import|package)([^;]+);', 2), ''), '^[[:space:]]+|[[:space:]]+$', '',
        'g') AS name
FROM (
    SELECT file_id, repo_name, file_path, len(lines) AS pieces, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM source_files)
)
WHERE line <> '' OR line_no < pieces
