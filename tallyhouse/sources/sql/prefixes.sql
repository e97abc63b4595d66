-- uses: imports, file_facts
SELECT * EXCLUDE (parts), unnest(if(starts_with(name, '.'), [name],
    list_transform(parts, lambda part, depth: array_to_string(parts[:depth], '.')))) AS package
FROM (
    SELECT file_id, repo_name, file_path, true AS is_import, 0 AS help, name, string_split(name, '.') AS parts
    FROM imports
    UNION ALL
    SELECT file_id, repo_name, NULL, false, help, package, string_split(package, '.')
    FROM file_facts WHERE package IS NOT NULL
)
