-- uses: run_wines, runs
SELECT id, winery, variety, province, country, points, price, opening.run_date AS valid_from,
    (
        SELECT min(later.run_date) FROM runs AS later
        WHERE later.run_date > opening.run_date AND NOT list_contains(opening.listed_in, later.run_date)
    ) AS valid_to
FROM (SELECT *, list(run_date) OVER (PARTITION BY id, wine) AS listed_in FROM run_wines JOIN runs USING (run_date))
    AS opening
WHERE previous_run IS NULL OR NOT list_contains(listed_in, previous_run)
