WITH stages AS (
    SELECT pid, fecha_visita, kings_visit AS kings, mitos::VARCHAR AS mitos FROM daily_scores
),
moves AS (
    SELECT staging, pid, stage AS from_stage, lead(stage) OVER days AS to_stage,
        lead(fecha_visita) OVER days - fecha_visita AS gap
    FROM stages
    UNPIVOT (stage FOR staging IN (kings, mitos))
    WINDOW days AS (PARTITION BY staging, pid ORDER BY fecha_visita)
)
SELECT staging, from_stage, to_stage,
    count(*) AS n_transitions, count(DISTINCT pid) AS n_patients, avg(gap) AS mean_days,
    count(*) / sum(count(*)) OVER (PARTITION BY staging, from_stage) AS share
FROM moves
WHERE to_stage IS NOT NULL
GROUP BY staging, from_stage, to_stage
