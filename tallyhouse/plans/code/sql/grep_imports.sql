-- uses: source_lines
SELECT line AS import_line FROM source_lines WHERE ends_with(file_path, '.java') AND starts_with(line, 'import')
