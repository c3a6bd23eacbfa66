-- Totals so far, each null from its first null input on.
SELECT yrq, user_id, course_id, week,
       if(count(pts_possible) OVER so_far = count(*) OVER so_far, sum(pts_possible) OVER so_far, NULL) AS csum_pts,
       if(count(score) OVER so_far = count(*) OVER so_far, sum(score) OVER so_far, NULL) AS csum_score,
       if(count(statuslate) OVER so_far = count(*) OVER so_far, sum(statuslate) OVER so_far, NULL) AS csum_late,
       if(count(statusmissing) OVER so_far = count(*) OVER so_far, sum(statusmissing) OVER so_far, NULL) AS csum_miss,
       if(count(statuson_time) OVER so_far = count(*) OVER so_far, sum(statuson_time) OVER so_far, NULL) AS csum_ontime,
       if(count(n_assgn) OVER so_far = count(*) OVER so_far, sum(n_assgn) OVER so_far, NULL) AS csum_assgn,
       curr_pct_score,
       coalesce(nullif(csum_score / csum_pts, 'nan'), 1) AS csum_pct_score
FROM graded_panel
WINDOW so_far AS (PARTITION BY yrq, user_id, course_id ORDER BY week)
