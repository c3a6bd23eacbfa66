-- The new term's page views in the shape of the historical feed.
PIVOT (SELECT *, category || '_week_' || week AS name FROM ingest_count_files WHERE feed = 'page_views')
ON name IN (
    'views_week_1', 'views_week_2', 'views_week_3', 'views_week_4', 'views_week_5', 'views_week_6',
    'views_week_7', 'views_week_8', 'views_week_9', 'views_week_10', 'views_week_11', 'views_week_12'
)
USING max(hits)
GROUP BY yrq, user_id, course_id
