-- Every row of the outputs that corrections can change, written out as one text.
SELECT 'visit_spine' AS output_name, pid, to_json(t)::VARCHAR AS content FROM visit_spine t
UNION ALL SELECT 'scored_visits', pid, to_json(t) FROM scored_visits t
UNION ALL SELECT 'diagnosed_cohort', pid, to_json(t) FROM diagnosed_cohort t
UNION ALL SELECT 'first_visit_cohort', pid, to_json(t) FROM first_visit_cohort t
UNION ALL SELECT 'kennedy_visits_report', pid, to_json(t) FROM kennedy_visits_report t
