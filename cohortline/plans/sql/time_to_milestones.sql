WITH reached AS (
    SELECT pid, milestone, min(plausible(fecha_visita)) AS day
    FROM (FROM curate_nutrition UNION ALL BY NAME FROM curate_respiratory)
    UNPIVOT (yes FOR milestone IN (
        indicacion_peg AS peg_indicated, portador_peg AS peg_fitted,
        indicacion_vmni AS vmni_indicated, portador_vmni AS vmni_fitted
    ))
    WHERE yes
    GROUP BY ALL
    UNION ALL
    SELECT pid, 'death', end_date FROM patient_summary WHERE died
)
SELECT pid, milestone, day IS NOT NULL AS reached, coalesce(day, end_date) AS event_date,
    (event_date - fecha_diagnostico)::INT AS days_from_diagnosis
FROM (
    SELECT *, unnest(['peg_indicated', 'peg_fitted', 'vmni_indicated', 'vmni_fitted', 'death'])
        AS milestone
    FROM patient_summary
)
LEFT JOIN reached USING (pid, milestone)
WHERE fecha_diagnostico IS NOT NULL
