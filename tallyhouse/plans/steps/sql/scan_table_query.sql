SELECT file_id, content FROM source_files
