SELECT form_table, row_no, pid,
    CASE WHEN pid IS NULL THEN 'missing_pid' WHEN fecha IS NULL THEN 'missing_date' ELSE 'blank' END
        AS reason
FROM raw_visits
ANTI JOIN union_visit_forms USING (form_table, row_no)
UNION ALL
SELECT 'datos_clinicos', row_no, pid, 'excluded'
FROM datos_clinicos
ANTI JOIN curate_clinical USING (row_no)
