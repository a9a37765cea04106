SELECT s.pid, s.fecha_visita, f.row_no AS functional_row_no, n.row_no AS nutrition_row_no,
    last_value(n.indicacion_peg IGNORE NULLS) OVER so_far AS indicacion_peg,
    last_value(n.portador_peg IGNORE NULLS) OVER so_far AS portador_peg
FROM visit_spine s
LEFT JOIN curate_functional f
    ON f.pid IS NOT DISTINCT FROM s.pid AND f.fecha_visita IS NOT DISTINCT FROM s.fecha_visita
LEFT JOIN curate_nutrition n
    ON n.pid IS NOT DISTINCT FROM s.pid AND n.fecha_visita IS NOT DISTINCT FROM s.fecha_visita
WINDOW so_far AS (
    PARTITION BY s.pid ORDER BY s.fecha_visita NULLS LAST, f.row_no, n.row_no
    ROWS UNBOUNDED PRECEDING
)
