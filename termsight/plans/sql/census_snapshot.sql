-- The cohort on census day.
SELECT * EXCLUDE (proc_ind) FROM all_snapshots WHERE proc_ind = 2
