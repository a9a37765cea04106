WITH written (output_name, pid, main_date) AS (
    SELECT 'curate_patients', pid, fecha_nacimiento FROM curate_patients
    UNION ALL SELECT 'curate_clinical', pid, fecha_diagnostico FROM curate_clinical
    UNION ALL SELECT 'curate_nutrition', pid, fecha_visita FROM curate_nutrition
    UNION ALL SELECT 'curate_respiratory', pid, fecha_visita FROM curate_respiratory
    UNION ALL SELECT 'curate_functional', pid, fecha_visita FROM curate_functional
    UNION ALL SELECT 'visit_spine', pid, fecha_visita FROM visit_spine
    UNION ALL SELECT 'scored_visits', pid, fecha_visita FROM scored_visits
    UNION ALL SELECT 'diagnosed_cohort', pid, fecha_diagnostico FROM diagnosed_cohort
    UNION ALL SELECT 'first_visit_cohort', pid, fecha_visita FROM first_visit_cohort
    UNION ALL SELECT 'kennedy_visits_report', pid, fecha_visita FROM kennedy_visits_report
)
SELECT output_name,
    count(written.output_name) AS n_rows,
    count(DISTINCT pid) AS n_patients,
    n_rows - count(main_date) AS n_undated,
    min(main_date) AS min_date,
    max(main_date) AS max_date
FROM unnest([
    'curate_patients', 'curate_clinical', 'curate_nutrition', 'curate_respiratory',
    'curate_functional', 'visit_spine', 'scored_visits', 'diagnosed_cohort', 'first_visit_cohort',
    'kennedy_visits_report'
]) outputs (output_name)
LEFT JOIN written USING (output_name)
GROUP BY outputs.output_name
