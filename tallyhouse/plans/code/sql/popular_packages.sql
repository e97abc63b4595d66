-- uses: prefixes
SELECT (row_number() OVER (ORDER BY count(*) DESC, package))::INTEGER AS place, package, count(*) AS uses
FROM prefixes WHERE is_import AND ends_with(file_path, '.java')
GROUP BY package QUALIFY place <= 5
