WITH weighings AS (
    FROM curate_nutrition
    WHERE pid IS NOT NULL AND plausible(fecha_visita) IS NOT NULL AND peso > 0
    QUALIFY row_no = max(row_no) OVER (PARTITION BY pid, fecha_visita)
),
baselines AS (
    SELECT pid, arg_min(peso_premorbido, fecha_visita) FILTER (peso_premorbido > 0) AS premorbid,
        coalesce(premorbid, arg_min(peso, fecha_visita)) AS baseline_kg
    FROM weighings
    GROUP BY pid
)
SELECT pid, fecha_visita, peso, baseline_kg,
    if(premorbid IS NULL, 'first_visit', 'premorbid') AS baseline_source,
    100 * (baseline_kg - peso) / baseline_kg AS loss_pct,
    (peso - lag(peso) OVER days) * 30.4375 / (fecha_visita - lag(fecha_visita) OVER days)
        AS kg_per_month
FROM weighings
JOIN baselines USING (pid)
WINDOW days AS (PARTITION BY pid ORDER BY fecha_visita)
