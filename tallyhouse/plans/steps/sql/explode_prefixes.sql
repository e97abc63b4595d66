-- uses: prefixes
SELECT file_id, name, package FROM prefixes WHERE is_import
