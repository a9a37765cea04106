WITH answers AS (
    SELECT 'esc_val_ela' AS form_table, row_no, pid, fecha_visita, field, value::DOUBLE AS value
    FROM curate_functional
    UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE (row_no, pid, fecha_visita, kings_r))))
    UNION ALL
    SELECT 'datos_antro', row_no, pid, fecha_visita, 'peso', peso FROM curate_nutrition
    UNION ALL
    SELECT 'datos_antro', row_no, pid, fecha_visita, field, value::DOUBLE FROM curate_nutrition
    UNPIVOT (value FOR field IN (indicacion_peg, portador_peg))
    UNION ALL
    SELECT 'fun_res', row_no, pid, fecha_visita, field, value::DOUBLE FROM curate_respiratory
    UNPIVOT (value FOR field IN (indicacion_vmni, portador_vmni))
)
SELECT form_table, pid, fecha_visita, field,
    count(DISTINCT value) AS n_values, count(*) AS n_forms, max(row_no) AS last_row_no
FROM answers
WHERE pid IS NOT NULL AND fecha_visita IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
