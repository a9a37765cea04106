WITH recoded AS (
    SELECT *,
        CASE estudios
            WHEN 'No sabe leer ni escribir' THEN 'Analfabeto'
            WHEN 'Secundarios (ESO, BUP, COU, etc)' THEN 'Secundarios'
            WHEN 'FP (grado medio o superior)' THEN 'Formacion profesional'
            WHEN 'Universidad' THEN 'Universitarios'
            WHEN 'Otro' THEN 'Otros'
            ELSE estudios
        END AS education,
        list_position([
            'Otros', 'Analfabeto', 'Primarios incompletos', 'Primarios completos', 'Secundarios',
            'Formacion profesional', 'Universitarios', 'Doctorado'
        ], education) AS estudios_rank
    FROM pacientes
)
SELECT row_no,
    if(estudios_rank > 0, education, NULL) AS estudios,
    estudios_rank,
    CASE situacion_laboral_actual
        WHEN 'Parado' THEN 'En paro (sin subsidio)'
        WHEN 'Parado con subsidio | Prestación' THEN 'En paro (con subsidio)'
        WHEN 'Incapacitado (o con invalidez permanente)' THEN 'Incapacitado'
        WHEN 'Otra' THEN 'Otros'
        ELSE answer(situacion_laboral_actual)
    END AS situacion_laboral_al_inicio
FROM recoded
