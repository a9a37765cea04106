SELECT cohort, year(fecha)::INT AS report_year,
    count(*) AS n_rows,
    count(DISTINCT pid) AS n_patients,
    count(*) FILTER (nhc IS NULL) AS n_without_nhc
FROM cohort_events
GROUP BY ALL
