-- The densities that term_score_density comes close to, from every value at every point.
WITH groups AS (
    SELECT yrq, measure_name, count(*) AS n_values, min(x) AS low, max(x) AS high, stddev_samp(x) AS deviation,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS middle_half
    FROM summary_values
    GROUP BY ALL
), points AS (
    SELECT *, if(middle_half > 1e-9, least(deviation, middle_half / 1.34), deviation) AS spread,
           0.9 * spread / pow(n_values, 0.2) AS bandwidth, unnest(range(512))::int AS point
    FROM groups
    WHERE high - low > 1e-9
), placed AS (
    SELECT *, low + (high - low) * point / 511 AS place FROM points
)
SELECT yrq, measure_name, point, n_values, bandwidth, place AS x,
       avg(exp(-pow((place - v.x) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM placed JOIN summary_values v USING (yrq, measure_name)
GROUP BY yrq, measure_name, point, n_values, bandwidth, place
