-- uses: source_lines
SELECT line AS import_line FROM source_lines WHERE starts_with(line, 'import')
