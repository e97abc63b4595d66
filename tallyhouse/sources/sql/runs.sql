SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run FROM winery_snapshots GROUP BY run_date
