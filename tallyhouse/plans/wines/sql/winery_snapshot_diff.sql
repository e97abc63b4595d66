-- uses: run_wines, runs
SELECT run_date, id, CASE WHEN a.price IS NULL THEN 'added' WHEN b.price IS NULL THEN 'removed'
    ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        if(a.winery IS DISTINCT FROM b.winery, 'winery', NULL),
        if(a.variety IS DISTINCT FROM b.variety, 'variety', NULL),
        if(a.province IS DISTINCT FROM b.province, 'province', NULL),
        if(a.country IS DISTINCT FROM b.country, 'country', NULL),
        if(a.points <> b.points, 'points', NULL), if(a.price <> b.price, 'price', NULL)) END AS changed_columns
FROM (SELECT run_wines.* REPLACE (runs.run_date AS run_date) FROM run_wines JOIN runs
    ON previous_run = run_wines.run_date) AS a
FULL JOIN run_wines AS b USING (run_date, id)
WHERE run_date > (SELECT min(run_date) FROM runs) AND a.wine IS DISTINCT FROM b.wine
