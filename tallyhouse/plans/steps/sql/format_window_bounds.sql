-- uses: till_windows
SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%S ') || strftime(window_end, '%Y-%m-%dT%H:%M:%S') AS "window",
    count(*) AS line_count
FROM till_windows GROUP BY ALL
