WITH counts AS (
    SELECT text AS pid,
        count(*) FILTER (form_table = 'pacientes') AS n_registrations,
        count(*) FILTER (form_table = 'datos_clinicos') AS n_clinical,
        count(*) - n_registrations - n_clinical AS n_visit_forms
    FROM raw_cells
    WHERE field = 'pid' AND text NOT IN ('-', 'NS/NC')
    GROUP BY text
)
SELECT pid, problem, n_registrations, n_clinical, n_visit_forms
FROM (
    SELECT *,
        n_registrations = 0 AS unregistered,
        n_registrations > 1 AS repeated_registration,
        n_clinical = 0 AS no_clinical,
        n_clinical > 1 AS repeated_clinical,
        n_visit_forms = 0 AS no_visits
    FROM counts
)
UNPIVOT (holds FOR problem IN (
    unregistered, repeated_registration, no_clinical, repeated_clinical, no_visits
))
WHERE holds
