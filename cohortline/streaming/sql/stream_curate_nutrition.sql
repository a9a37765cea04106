SELECT row_no, pid, fecha_visita, fecha_indicacion_peg, estatura, peso, imc,
    indicacion_peg, portador_peg, uso_peg, disfagia
FROM curate_nutrition
