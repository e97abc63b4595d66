SELECT file_name, first(file_name) OVER (PARTITION BY lines ORDER BY arrived_on, file_name) AS original_file,
    len(lines) AS data_lines
FROM (
    SELECT file_name, min(arrived_on) AS arrived_on, list(raw_line ORDER BY raw_line) FILTER (line_no <> 1) AS lines
    FROM sales_csv GROUP BY file_name
)
WHERE len(lines) > 0
QUALIFY file_name <> original_file
