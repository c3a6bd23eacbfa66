-- The long page-view measures spread into one column per week.
WITH spread AS (
    PIVOT (SELECT *, printf('wk%02d', week) AS label FROM page_view_weeks)
    ON label IN ('wk01', 'wk02', 'wk03', 'wk04', 'wk05', 'wk06', 'wk07', 'wk08', 'wk09', 'wk10', 'wk11', 'wk12')
    USING max(views) AS views, max(csum_pgvw) AS csum_pgvw,
          max(crs_avg_pgvw) AS crs_avg_pgvw, max(usr_avg_pgvw) AS usr_avg_pgvw
    GROUP BY yrq, user_id, course_id
)
SELECT yrq, user_id, course_id,
       COLUMNS('(wk..)_(views)') AS '\2_\1', COLUMNS('(wk..)_(csum_pgvw)') AS '\2_\1',
       COLUMNS('(wk..)_(crs_avg_pgvw)') AS '\2_\1', COLUMNS('(wk..)_(usr_avg_pgvw)') AS '\2_\1'
FROM spread
