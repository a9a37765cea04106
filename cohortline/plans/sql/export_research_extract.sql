WITH subjects AS (
    SELECT pid, fecha_diagnostico, sexo, died, follow_up_days,
        (floor(age_years / 10) * 10)::INT AS band,
        patron_debilidad_inicial AS region,
        count(*) OVER (PARTITION BY sexo, band, region) < 5 AS masked
    FROM patient_summary
    WHERE fecha_diagnostico IS NOT NULL
)
SELECT sha256('study-1:' || pid) AS subject_id,
    (fecha_visita - fecha_diagnostico)::INT AS day_no,
    if(masked, NULL, subjects.sexo) AS sexo,
    if(masked, NULL, band) AS age_band,
    if(masked, NULL, region) AS onset,
    masked, died, follow_up_days, alsfrs_total, kings_visit, mitos
FROM subjects
LEFT JOIN daily_scores USING (pid)
