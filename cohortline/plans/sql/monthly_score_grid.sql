WITH totals AS (
    SELECT pid, fecha_visita AS day, alsfrs_total::DOUBLE AS total FROM daily_scores
    WHERE alsfrs_total IS NOT NULL
),
grid AS (
    SELECT pid, month_no::INT AS month_no, first_day + 30 * month_no::INT AS grid_date
    FROM (
        SELECT pid, min(day) AS first_day,
            unnest(generate_series(0, (max(day) - min(day)) // 30)) AS month_no
        FROM totals
        GROUP BY pid
    )
)
SELECT grid.*,
    a.total + coalesce((b.total - a.total) * (grid_date - a.day) / nullif(b.day - a.day, 0), 0)
        AS alsfrs_total,
    least(grid_date - a.day, b.day - grid_date)::INT AS days_to_nearest
FROM grid
ASOF JOIN totals a ON a.pid = grid.pid AND a.day <= grid_date
ASOF JOIN totals b ON b.pid = grid.pid AND b.day >= grid_date
