-- Missing keys, repeats and conflicts, comparing rows as text.
WITH feed_rows AS (
    SELECT 'weekly_assignments' AS table_name, yrq, yrq || '/' || user_id || '/' || course_id || '/' || week AS row_key,
           [*COLUMNS('pts_possible|score|n_assgn|status')]::varchar AS cells, epoch_us(pulled_at) AS pull
    FROM weekly_assignments
    UNION ALL
    SELECT 'weekly_page_views', yrq, yrq || '/' || user_id || '/' || course_id, [*COLUMNS('_week_')]::varchar, 0
    FROM weekly_page_views
    UNION ALL
    SELECT 'weekly_url_counts', yrq, yrq || '/' || user_id || '/' || course_id, [*COLUMNS('_week_')]::varchar, 0
    FROM weekly_url_counts
), by_key AS (
    SELECT table_name, yrq, row_key, count(*) AS n, count(DISTINCT (cells, pull)) AS n_distinct,
           count(DISTINCT cells) AS n_versions
    FROM feed_rows
    GROUP BY ALL
)
SELECT table_name, yrq, sum(n)::bigint AS n_rows, sum(if(row_key IS NULL, n, 0))::bigint AS n_null_key,
       count(row_key) AS n_keys, sum(if(row_key IS NULL, 0, n - n_distinct))::bigint AS n_exact_repeats,
       count(row_key) FILTER (n_versions > 1) AS n_conflicting_keys
FROM by_key
GROUP BY ALL
