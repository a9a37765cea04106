SELECT row_no,
    without_markers(e.pid) AS pid,
    read_date(fecha_visita_esc_val_ela) AS fecha_visita,
    items.* EXCLUDE (row_no) RENAME (insuficiencia_respiratoria AS insuf_resp),
    without_markers(kings) AS kings_r
FROM esc_val_ela e
JOIN (
    FROM type_integers WHERE list_count([*COLUMNS(* EXCLUDE (row_no))]) > 0
) items USING (row_no)
WHERE e.pid IS NOT NULL AND fecha_visita_esc_val_ela IS NOT NULL
