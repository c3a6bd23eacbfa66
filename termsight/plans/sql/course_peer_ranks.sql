-- Mid-ranks within each class.
WITH enrollments AS (
    SELECT yrq, user_id, course_id, csum_pgvw_wk03 AS early_views, csum_pct_score_wk03 AS early_score
    FROM page_view_features FULL JOIN assignment_features USING (yrq, user_id, course_id)
)
SELECT yrq, user_id, course_id, count(*) OVER peers AS n_peers,
       early_views,
       if(early_views IS NULL, NULL,
          (rank() OVER by_views - 1 + count(*) OVER by_views) / 2 / count(early_views) OVER peers) AS views_standing,
       early_score,
       if(early_score IS NULL, NULL,
          (rank() OVER by_score - 1 + count(*) OVER by_score) / 2 / count(early_score) OVER peers) AS score_standing
FROM enrollments
WINDOW peers AS (PARTITION BY yrq, course_id),
       by_views AS (PARTITION BY yrq, course_id ORDER BY early_views NULLS LAST),
       by_score AS (PARTITION BY yrq, course_id ORDER BY early_score NULLS LAST)
