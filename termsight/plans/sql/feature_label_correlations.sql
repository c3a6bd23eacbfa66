-- Each feature against the label.
WITH cells AS (
    SELECT feature, y, if(isfinite(x) AND y IS NOT NULL, x, NULL) AS x
    FROM (SELECT * FROM training_set UNION ALL BY NAME SELECT NULL::int AS y)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('_wk0')))
)
SELECT feature, count(x) AS n_rows, avg(x) FILTER (y = 1) AS mean_adverse, avg(x) FILTER (y = 0) AS mean_other,
       nullif(corr(x, y), 'nan') AS correlation
FROM cells
GROUP BY feature
