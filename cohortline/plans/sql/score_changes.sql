SELECT pid, fecha_visita, alsfrs_total,
    (fecha_visita - lag(fecha_visita) OVER days)::INT AS days_since_previous,
    try_cast(alsfrs_total::BIGINT - lag(alsfrs_total) OVER days AS INT) AS change_since_previous,
    max(alsfrs_total) OVER (
        days RANGE BETWEEN INTERVAL 180 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS best_180,
    try_cast(best_180::BIGINT - alsfrs_total AS INT) AS drop_180
FROM daily_scores
WHERE alsfrs_total IS NOT NULL
WINDOW days AS (PARTITION BY pid ORDER BY fecha_visita)
