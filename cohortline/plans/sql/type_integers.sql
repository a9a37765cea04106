SELECT row_no,
    read_integer(lenguaje) AS lenguaje,
    read_integer(salivacion) AS salivacion,
    read_integer(deglucion) AS deglucion,
    read_integer(escritura) AS escritura,
    read_integer(cortar_sin_peg) AS cortar_sin_peg,
    read_integer(cortar_con_peg) AS cortar_con_peg,
    read_integer(vestido) AS vestido,
    read_integer(cama) AS cama,
    read_integer(caminar) AS caminar,
    read_integer(subir_escaleras) AS subir_escaleras,
    read_integer(disnea) AS disnea,
    read_integer(ortopnea) AS ortopnea,
    read_integer(insuficiencia_respiratoria) AS insuficiencia_respiratoria
FROM esc_val_ela
