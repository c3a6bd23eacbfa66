-- Distinct weeks of the terms in scope.
SELECT DISTINCT yrq, yrq_desc, fiscal_yr, qtr, week
FROM calendar_days
WHERE yrq BETWEEN (SELECT min(yrq) FROM weekly_page_views) AND (SELECT max(yrq) FROM weekly_page_views)
