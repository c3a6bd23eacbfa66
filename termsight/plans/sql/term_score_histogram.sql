-- Sixteen bins per term and measure.
SELECT yrq, measure_name, bin, count(*) FILTER (bin = own_bin) AS n_values, avg((bin = own_bin)::int) AS share
FROM (
    SELECT *, least(greatest(floor(x * 16), 0), 15) AS own_bin, unnest(range(16))::int AS bin FROM summary_values
)
GROUP BY ALL
