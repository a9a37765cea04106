SELECT row_no,
    read_date(fecha_visita_datos_antro) AS fecha_visita_datos_antro,
    read_date(fecha_suplementacion_nutricional) AS fecha_suplementacion_nutricional,
    read_date(fecha_inicio_suplementacion_nutricional_entera)
        AS fecha_inicio_suplementacion_nutricional_entera,
    read_date(fecha_indicacion_peg) AS fecha_indicacion_peg,
    read_date(fecha_complicacion_peg) AS fecha_complicacion_peg
FROM datos_antro
