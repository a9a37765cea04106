-- The patient of every row of the five raw form tables and the ten outputs of the whole run.
SELECT 'pacientes' AS output_name, pid FROM pacientes
UNION ALL SELECT 'datos_clinicos', pid FROM datos_clinicos
UNION ALL SELECT 'datos_antro', pid FROM datos_antro
UNION ALL SELECT 'fun_res', pid FROM fun_res
UNION ALL SELECT 'esc_val_ela', pid FROM esc_val_ela
UNION ALL SELECT 'curate_patients', pid FROM curate_patients
UNION ALL SELECT 'curate_clinical', pid FROM curate_clinical
UNION ALL SELECT 'curate_nutrition', pid FROM curate_nutrition
UNION ALL SELECT 'curate_respiratory', pid FROM curate_respiratory
UNION ALL SELECT 'curate_functional', pid FROM curate_functional
UNION ALL SELECT 'visit_spine', pid FROM visit_spine
UNION ALL SELECT 'scored_visits', pid FROM scored_visits
UNION ALL SELECT 'diagnosed_cohort', pid FROM diagnosed_cohort
UNION ALL SELECT 'first_visit_cohort', pid FROM first_visit_cohort
UNION ALL SELECT 'kennedy_visits_report', pid FROM kennedy_visits_report
