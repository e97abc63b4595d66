-- uses: prefixes
SELECT file_id, package, help FROM prefixes WHERE NOT is_import
