-- uses: imports
SELECT file_id, name FROM imports
