-- uses: imports
SELECT imported_package AS package, count(*) AS import_lines, count(*) - count(word) AS unused_lines
FROM imports
LEFT JOIN (
    SELECT DISTINCT file_id, unnest(regexp_extract_all(line, '[A-Za-z0-9_$]+')) AS word
    FROM source_lines WHERE NOT regexp_matches(line, '^(import|package)')
) AS words ON words.file_id = imports.file_id AND word = string_split(name, '.')[-1]
WHERE imported_package IS NOT NULL AND regexp_matches(name, '\.[A-Za-z0-9_$]+$')
GROUP BY imported_package
