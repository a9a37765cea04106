WITH tests AS (
    SELECT f.row_no, r.row_no AS respiratory_row_no,
        (r.fecha_visita - f.fecha_visita)::INT AS respiratory_gap_days, pcf, portador_vmni
    FROM curate_functional f
    JOIN curate_respiratory r USING (pid)
    WHERE abs(respiratory_gap_days) <= 90
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f.row_no ORDER BY abs(respiratory_gap_days), r.fecha_visita, r.row_no DESC
    )
),
weighings AS (
    SELECT f.row_no, n.row_no AS nutrition_row_no,
        (n.fecha_visita - f.fecha_visita)::INT AS nutrition_gap_days, peso
    FROM curate_functional f
    JOIN curate_nutrition n USING (pid)
    WHERE abs(nutrition_gap_days) <= 90 AND peso IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f.row_no ORDER BY abs(nutrition_gap_days), n.fecha_visita, n.row_no DESC
    )
)
SELECT *
FROM (SELECT row_no, pid, fecha_visita FROM curate_functional)
LEFT JOIN tests USING (row_no)
LEFT JOIN weighings USING (row_no)
