WITH subjects AS (
    SELECT unnest(['all', coalesce(patron_debilidad_inicial, 'unknown')]) AS onset,
        follow_up_days, died
    FROM patient_summary
    WHERE follow_up_days IS NOT NULL
),
death_days AS (
    SELECT onset, follow_up_days,
        (
            SELECT count(*) FROM subjects s
            WHERE s.onset = d.onset AND s.follow_up_days >= d.follow_up_days
        ) AS n_at_risk,
        count(*) AS n_deaths
    FROM subjects d
    WHERE died
    GROUP BY onset, follow_up_days
)
SELECT *, product(1 - n_deaths / n_at_risk) OVER so_far AS survival,
    nullif(survival, 0) * sqrt(sum(n_deaths / (n_at_risk * (n_at_risk - n_deaths))) OVER so_far)
        AS std_error
FROM death_days
WINDOW so_far AS (PARTITION BY onset ORDER BY follow_up_days)
