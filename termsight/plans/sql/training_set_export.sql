-- Nulls and infinities in each column of the training set.
WITH counts AS (
    SELECT count(*) AS n_rows,
           [count(*) - count(COLUMNS(*)), count(if(COLUMNS(*)::varchar IN ('inf', '-inf'), 1, NULL))] AS '\0'
    FROM training_set
)
SELECT column_name, if(column_name = 'course', 'categorical', 'numeric') AS var_type, n_rows,
       found[1] AS n_null, found[2] AS n_infinite
FROM counts UNPIVOT (found FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
