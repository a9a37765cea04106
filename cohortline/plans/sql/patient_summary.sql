WITH visits AS (
    SELECT pid, min(day) AS first_visit, max(day) AS last_visit, count(day) AS n
    FROM (SELECT pid, plausible(fecha_visita) AS day FROM visit_spine)
    GROUP BY pid
),
joined AS (
    SELECT *, plausible(fecha_diagnostico) AS diagnosis, plausible(fecha_exitus) AS death,
        (diagnosis - fecha_nacimiento) / 365.25::DOUBLE AS age
    FROM current_registrations
    LEFT JOIN current_clinical_forms USING (pid)
    LEFT JOIN visits USING (pid)
)
SELECT pid, sexo, exitus, diagnosis AS fecha_diagnostico,
    patron_debilidad_inicial, estudio_gen_c9, riluzol,
    if(age BETWEEN 0 AND 110, age, NULL) AS age_years,
    first_visit, last_visit, coalesce(n, 0) AS n_visits,
    death IS NOT NULL AS died,
    if(died, death, last_visit) AS end_date,
    if(end_date >= diagnosis, end_date - diagnosis, NULL)::INT AS follow_up_days
FROM joined
