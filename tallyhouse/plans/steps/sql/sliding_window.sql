-- uses: till_windows
SELECT * EXCLUDE (event_time) FROM till_windows
