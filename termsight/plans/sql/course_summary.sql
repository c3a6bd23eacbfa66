-- End-of-term totals and rates.
SELECT yrq, user_id, course_id,
       coalesce(sum(pts_possible), 0) AS tot_crs_pts,
       coalesce(sum(n_assgn), 0) AS tot_crs_assgn,
       coalesce(sum(score), 0) AS fin_pts,
       if(isnan(fin_pts / tot_crs_pts), NULL, least(fin_pts / tot_crs_pts, 1)) AS fin_pct,
       nullif(coalesce(sum(statusmissing), 0) / tot_crs_assgn, 'nan') AS fin_miss,
       nullif(coalesce(sum(statuson_time), 0) / tot_crs_assgn, 'nan') AS fin_ontime,
       nullif(coalesce(sum(statuslate), 0) / tot_crs_assgn, 'nan') AS fin_late,
       if(tot_crs_pts > 0, ln(tot_crs_pts), NULL) AS log_crs_pts,
       if(fin_pts > 0, ln(fin_pts), NULL) AS log_fin_pts
FROM graded_panel
GROUP BY yrq, user_id, course_id
