-- uses: till_lines
SELECT *, window_start + INTERVAL 1 HOUR AS window_end
FROM (
    SELECT file_name, line_no, event_time,
        time_bucket(INTERVAL 30 MINUTE, coalesce(event_time, TIMESTAMP '2024-01-15 02:00:00'))
            - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start
    FROM till_lines
)
