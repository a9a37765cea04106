WITH subjects AS (
    SELECT trait, level, follow_up_days, died
    FROM (SELECT * REPLACE (riluzol::VARCHAR AS riluzol) FROM patient_summary)
    UNPIVOT (level FOR trait IN (sexo, patron_debilidad_inicial, estudio_gen_c9, riluzol))
    WHERE follow_up_days IS NOT NULL
),
risk_sets AS (
    SELECT trait, level, day,
        count(*) FILTER (follow_up_days >= day) AS own,
        sum(own) OVER (PARTITION BY trait, day) AS everybody,
        deaths
    FROM subjects
    JOIN (
        SELECT trait, follow_up_days AS day, count(*) FILTER (died) AS deaths
        FROM subjects
        GROUP BY ALL
    ) USING (trait)
    GROUP BY trait, level, day, deaths
),
moments AS (
    SELECT trait, level,
        sum(deaths * own / everybody) AS expected_deaths,
        sum(
            deaths * own / everybody * (1 - own / everybody)
            * (everybody - deaths) / greatest(everybody - 1, 1)
        ) AS variance
    FROM risk_sets
    GROUP BY ALL
)
SELECT trait, level, count(*) AS n_patients, count(*) FILTER (died) AS n_deaths, expected_deaths,
    (n_deaths - expected_deaths) ^ 2 / nullif(variance, 0) AS chi_square
FROM subjects
JOIN moments USING (trait, level)
GROUP BY trait, level, expected_deaths, variance
