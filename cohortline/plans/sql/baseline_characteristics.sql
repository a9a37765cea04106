SELECT coalesce(y, 'all') AS diagnosis_year,
    coalesce(s, 'all') AS sexo,
    coalesce(o, 'all') AS onset,
    count(*) AS n_patients, count(*) FILTER (died) AS n_died,
    avg(age_years) AS mean_age, median(age_years) AS median_age, avg(riluzol::INT) AS riluzol_share
FROM (
    SELECT *, year(fecha_diagnostico)::VARCHAR AS y, coalesce(sexo, 'unknown') AS s,
        coalesce(patron_debilidad_inicial, 'unknown') AS o
    FROM patient_summary
    WHERE fecha_diagnostico IS NOT NULL
)
GROUP BY CUBE (y, s, o)
HAVING n_patients > 0
