-- uses: file_facts
SELECT file_id, package FROM file_facts
