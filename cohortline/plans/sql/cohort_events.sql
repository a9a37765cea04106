SELECT cohort, e.pid, nhc, cip, fecha
FROM (
    SELECT 'diagnosed' AS cohort, pid, fecha_diagnostico AS fecha FROM curate_clinical
    UNION ALL
    SELECT 'first_visit', pid, min(fecha_visita) FROM visit_spine GROUP BY pid
) e
LEFT JOIN curate_patients p ON p.pid IS NOT DISTINCT FROM e.pid
WHERE fecha IS NOT NULL
