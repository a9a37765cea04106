SELECT pid, last_visit, (DATE '2023-02-24' - last_visit)::INT AS days_unseen,
    alsfrs_total AS last_total, fecha_visita AS last_scored
FROM patient_summary
LEFT JOIN (
    FROM daily_scores
    WHERE alsfrs_total IS NOT NULL
    QUALIFY visit_no = max(visit_no) OVER (PARTITION BY pid)
) USING (pid)
WHERE NOT died AND exitus IS NOT TRUE AND days_unseen > 180
