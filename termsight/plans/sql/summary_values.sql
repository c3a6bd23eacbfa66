-- The finite final scores and status rates, one per row.
SELECT yrq, measure_name, x
FROM course_summary UNPIVOT (x FOR measure_name IN (fin_pct, fin_miss, fin_ontime, fin_late))
WHERE isfinite(x)
