SELECT row_no, pid, fecha_visita, mitos,
    (rank() OVER (PARTITION BY pid ORDER BY fecha_visita NULLS LAST))::INTEGER AS visit_rank
FROM mitos_stage
QUALIFY visit_rank <= 3
