SELECT month_start,
    count(*) FILTER (fecha_diagnostico >= month_start) AS n_diagnosed,
    count(*) FILTER (died AND end_date <= month_end) AS n_deaths,
    count(pid) AS n_under_care,
    coalesce(
        sum(least(end_date, month_end) - greatest(fecha_diagnostico, month_start) + 1)
            FILTER (pid IS NOT NULL),
        0
    )::BIGINT AS patient_days
FROM (
    SELECT first_day::DATE AS month_start, last_day(first_day) AS month_end
    FROM generate_series(DATE '2010-01-01', DATE '2023-02-01', INTERVAL 1 MONTH) months (first_day)
)
LEFT JOIN patient_summary
    ON follow_up_days IS NOT NULL AND fecha_diagnostico <= month_end AND end_date >= month_start
GROUP BY month_start
