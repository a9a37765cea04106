WITH limits AS (
    SELECT e.*,
        DATE '2010-01-01' AS before_registry, DATE '2023-02-24' AS after_snapshot,
        fecha_nacimiento AS before_birth, fecha_exitus AS after_death
    FROM (
        SELECT form_table, row_no, pid, fecha_visita AS event_date FROM union_visit_forms
        UNION ALL
        SELECT 'datos_clinicos', row_no, pid, fecha_diagnostico FROM curate_clinical
    ) e
    LEFT JOIN current_registrations USING (pid)
)
SELECT form_table, row_no, violation, pid, event_date, limit_date
FROM limits
UNPIVOT (limit_date FOR violation IN (before_registry, after_snapshot, before_birth, after_death))
WHERE if(violation LIKE 'before%', event_date < limit_date, event_date > limit_date)
