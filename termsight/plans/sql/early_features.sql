-- The features of weeks 1 to 3, with 0 for gaps.
SELECT yrq, user_id, course_id, coalesce(COLUMNS('.*_wk0[123]'), 0) AS '\0' FROM weekly_features
