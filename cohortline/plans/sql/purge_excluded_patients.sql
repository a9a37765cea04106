SELECT form_table,
    count(*) AS n_before,
    count(pid) AS n_deleted,
    count(DISTINCT pid) AS n_patients_deleted,
    count(*) - count(pid) AS n_after
FROM raw_cells
LEFT JOIN excluded_pids ON pid = text
WHERE field = 'pid'
GROUP BY ALL
