-- The assessments of all releases are curated together, under row numbers that tell them apart.
WITH days AS (
    SELECT DATE '2023-02-24' AS release_date
    UNION SELECT snapshot_date FROM esc_val_ela_updates WHERE snapshot_date > DATE '2023-02-24'
),
releases AS (SELECT *, lead(release_date) OVER (ORDER BY release_date) AS next_date FROM days),
merged AS (
    FROM (FROM esc_val_ela UNION ALL BY NAME FROM esc_val_ela_updates)
    JOIN days ON change_no IS NULL OR snapshot_date <= release_date
    QUALIFY deleted IS NOT TRUE AND 1 = row_number() OVER (
        PARTITION BY release_date, row_no ORDER BY snapshot_date DESC NULLS LAST, change_no DESC
    )
),
numbered AS MATERIALIZED (SELECT * REPLACE (row_number() OVER () AS row_no) FROM merged),
assessed AS (WITH esc_val_ela AS (FROM numbered) FROM ($curate_functional)),
spines AS (
    SELECT release_date, a.pid, fecha_visita FROM assessed a JOIN numbered USING (row_no)
    UNION
    SELECT unnest((SELECT list(release_date) FROM days)), pid, fecha_visita
    FROM union_visit_forms WHERE form_table <> 'esc_val_ela'
),
events (release_date, report, pid, report_date) AS (
    SELECT unnest((SELECT list(release_date) FROM days)), 'diagnosed_cohort', pid, fecha_diagnostico
    FROM curate_clinical
    UNION ALL
    SELECT release_date, 'first_visit_cohort', pid, min(fecha_visita) FROM spines GROUP BY ALL
    UNION ALL
    SELECT release_date, 'kennedy_visits_report', pid, fecha_visita
    FROM spines WHERE pid IN (SELECT pid FROM curate_clinical WHERE estudio_gen_kennedy = 'Alterado')
),
appearances AS (
    SELECT unnest([release_date, next_date]) AS release_date, unnest([true, false]) AS is_now,
        report, e.pid, nhc, cip, report_date
    FROM events e
    JOIN releases USING (release_date)
    LEFT JOIN curate_patients p ON p.pid IS NOT DISTINCT FROM e.pid
    WHERE year(report_date) = 2022
)
SELECT * EXCLUDE (is_now),
    count(*) FILTER (is_now) AS n_now,
    count(*) FILTER (NOT is_now) AS n_previous
FROM appearances
WHERE release_date IS NOT NULL
GROUP BY ALL
