SELECT year(fecha_visita)::INT AS visit_year,
    CASE
        WHEN alsfrs_total IS NOT NULL THEN 'scored'
        WHEN portador_peg IS NULL THEN 'peg_unknown'
        WHEN list_count(items) = 12 AND if(portador_peg, cortar_con_peg, cortar_sin_peg) IS NULL
            THEN 'other_cutting_item'
        ELSE 'missing_item'
    END AS status,
    count(*) AS n_rows,
    count(DISTINCT pid) AS n_patients,
    count(*) FILTER (list_min(items) < 0 OR list_max(items) > 4) AS n_out_of_range
FROM (
    SELECT *, [
        lenguaje, salivacion, deglucion, escritura, cortar_sin_peg, cortar_con_peg, vestido,
        cama, caminar, subir_escaleras, disnea, ortopnea, insuf_resp
    ] AS items
    FROM scored_visits
)
GROUP BY ALL
