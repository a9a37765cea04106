SELECT row_no,
    read_yes_no(indicacion_peg) AS indicacion_peg,
    read_yes_no(portador_peg) AS portador_peg,
    read_yes_no(complicacion_peg) AS complicacion_peg,
    read_yes_no(retirada) AS retirada,
    read_yes_no(espesante) AS espesante,
    read_yes_no(suplementacion_nutricional_oral) AS suplementacion_nutricional_oral,
    read_yes_no(suplementacion_nutricional_entera) AS suplementacion_nutricional_entera,
    read_yes_no(restrenimiento) AS restrenimiento,
    read_yes_no(laxante) AS laxante,
    read_checkbox(motivo_indicacion_disfagia) AS motivo_indicacion_disfagia,
    read_checkbox(motivo_indicacion_peso) AS motivo_indicacion_peso
FROM datos_antro
