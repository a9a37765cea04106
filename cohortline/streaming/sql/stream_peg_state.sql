SELECT pid,
    arg_max(indicacion_peg, place) FILTER (indicacion_peg IS NOT NULL) AS indicacion_peg,
    arg_max(row_no, place) FILTER (indicacion_peg IS NOT NULL) AS indicacion_row_no,
    arg_max(portador_peg, place) FILTER (portador_peg IS NOT NULL) AS portador_peg,
    arg_max(row_no, place) FILTER (portador_peg IS NOT NULL) AS portador_row_no,
    count(*) AS n_forms,
    max(fecha_visita) AS last_visit
FROM (
    SELECT *, row_number() OVER (ORDER BY fecha_visita NULLS LAST, row_no) AS place
    FROM curate_nutrition
)
GROUP BY pid
