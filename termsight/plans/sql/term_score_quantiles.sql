-- Interpolated quantiles per term.
SELECT yrq, measure_name, count(*) AS n_values, min(x) AS min_value,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) AS max_value, avg(x) AS mean_value
FROM summary_values
GROUP BY ALL
