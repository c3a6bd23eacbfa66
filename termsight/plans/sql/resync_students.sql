-- Each student of the landed table or of the database, with the columns in which the two differ.
WITH landed AS (
    SELECT *, if(has_entry, struct_pack(
        first_yr_regis, first_qtr_regis, conditional, provisional, hs_for_lang_yrs, hs_math_level
    ), NULL) AS entry
    FROM land_records
), compared AS (
    SELECT a.student_key AS old_key, b.student_key AS new_key, b.login, b.student_name, b.warehouse_key, concat_ws(',',
        if(a.entry IS DISTINCT FROM b.entry, 'entry', NULL),
        if(a.last_yr_enrolled IS DISTINCT FROM b.last_yr_enrolled, 'last_yr_enrolled', NULL),
        if(a.login IS DISTINCT FROM b.login, 'login', NULL),
        if(a.s1_high_act IS DISTINCT FROM b.s1_high_act, 's1_high_act', NULL),
        if(a.s1_high_acte IS DISTINCT FROM b.s1_high_acte, 's1_high_acte', NULL),
        if(a.s1_high_actm IS DISTINCT FROM b.s1_high_actm, 's1_high_actm', NULL),
        if(a.s1_high_actr IS DISTINCT FROM b.s1_high_actr, 's1_high_actr', NULL),
        if(a.s1_high_actsr IS DISTINCT FROM b.s1_high_actsr, 's1_high_actsr', NULL),
        if(a.s1_high_satm IS DISTINCT FROM b.s1_high_satm, 's1_high_satm', NULL),
        if(a.s1_high_satmth IS DISTINCT FROM b.s1_high_satmth, 's1_high_satmth', NULL),
        if(a.s1_high_satrw IS DISTINCT FROM b.s1_high_satrw, 's1_high_satrw', NULL),
        if(a.s1_high_satv IS DISTINCT FROM b.s1_high_satv, 's1_high_satv', NULL),
        if(a.student_name IS DISTINCT FROM b.student_name, 'student_name', NULL),
        if(a.student_no IS DISTINCT FROM b.student_no, 'student_no', NULL),
        if(a.warehouse_key IS DISTINCT FROM b.warehouse_key, 'warehouse_key', NULL)
    ) AS differing
    FROM students a FULL JOIN landed b ON a.student_key = b.student_key
)
SELECT coalesce(old_key, new_key) AS student_key,
       CASE WHEN old_key IS NULL THEN 'inserted' WHEN new_key IS NULL THEN 'deleted'
            WHEN differing <> '' THEN 'updated' ELSE 'kept' END AS change_type,
       if(change_type = 'updated', differing, NULL) AS changed_columns, login, student_name, warehouse_key
FROM compared
