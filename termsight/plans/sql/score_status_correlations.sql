-- The final score against each status rate.
WITH pairs AS (
    SELECT * FROM course_summary UNPIVOT (rate FOR rate_name IN (fin_miss, fin_ontime, fin_late))
    WHERE isfinite(rate) AND isfinite(fin_pct)
)
SELECT rate_name, count(rate) AS n_pairs, nullif(corr(fin_pct, rate), 'nan') AS correlation
FROM (VALUES ('fin_miss'), ('fin_ontime'), ('fin_late')) rates(rate_name) LEFT JOIN pairs USING (rate_name)
GROUP BY rate_name
