-- uses: till_windows
SELECT window_start, window_end, count(*) AS line_count FROM till_windows WHERE event_time IS NOT NULL GROUP BY ALL
