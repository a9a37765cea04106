SELECT row_no,
    without_markers(pid) AS pid,
    read_integer(nhc) AS nhc,
    without_markers(cip) AS cip,
    read_date(fecha_nacimiento) AS fecha_nacimiento,
    CASE sexo WHEN 'Hombre' THEN 'Male' WHEN 'Mujer' THEN 'Female' END AS sexo,
    read_yes_no(exitus) AS exitus,
    read_date(fecha_exitus) AS fecha_exitus,
    e.estudios,
    e.situacion_laboral_al_inicio,
    without_markers(situacion_laboral_actual_otra) AS situacion_laboral_al_inicio_otro,
    without_markers(ultima_ocupacion) AS ultima_ocupacion_al_inicio,
    without_markers(estudios_otro_cual) AS estudios_otros,
    m.municipio_residencia
FROM pacientes
JOIN std_education_employment e USING (row_no)
JOIN std_municipality m USING (row_no)
