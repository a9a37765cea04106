SELECT t.functional_row_no, t.nutrition_row_no, t.pid, t.fecha_visita,
    indicacion_peg, portador_peg,
    f.* EXCLUDE (row_no, pid, fecha_visita, kings_r),
    try_cast(lenguaje::BIGINT + salivacion + deglucion AS INT) AS alsfrs_bulbar,
    try_cast(
        escritura::BIGINT + vestido
        + CASE portador_peg WHEN true THEN cortar_con_peg WHEN false THEN cortar_sin_peg END AS INT
    ) AS alsfrs_fmotor,
    try_cast(cama::BIGINT + caminar + subir_escaleras AS INT) AS alsfrs_gmotor,
    try_cast(disnea::BIGINT + ortopnea + insuf_resp AS INT) AS alsfrs_resp,
    try_cast(alsfrs_bulbar::BIGINT + alsfrs_fmotor + alsfrs_gmotor + alsfrs_resp AS INT)
        AS alsfrs_total,
    kings_r, kings_c, mitos
FROM peg_state_timeline t
JOIN curate_functional f ON f.row_no = t.functional_row_no
JOIN mitos_stage m ON m.row_no = t.functional_row_no
JOIN kings_stage k
    ON k.functional_row_no = t.functional_row_no
    AND k.nutrition_row_no IS NOT DISTINCT FROM t.nutrition_row_no
