SELECT file_id, content FROM source_files ORDER BY file_id LIMIT 3000
