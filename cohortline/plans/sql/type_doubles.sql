SELECT row_no,
    read_double(estatura) AS estatura,
    read_double(peso) AS peso,
    read_double(peso_premorbido) AS peso_premorbido,
    read_double(peso_colocacion_peg) AS peso_colocacion_peg,
    read_double(imc_actual) AS imc_actual
FROM datos_antro
