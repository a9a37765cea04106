FROM first_visit_cohort
