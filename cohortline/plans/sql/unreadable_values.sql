WITH refused_categories AS (
    SELECT 'pacientes' AS form_table, row_no, field
    FROM curate_patients
    UNPIVOT INCLUDE NULLS (label FOR field IN (sexo, estudios))
    WHERE label IS NULL
    UNION ALL
    SELECT 'datos_clinicos', row_no, field
    FROM (FROM std_cognition JOIN extract_gene_results USING (row_no))
    UNPIVOT INCLUDE NULLS (label FOR field IN (
        resultado_estudio_cognitivo AS estudio_cognitivo,
        estudio_gen_c9 AS resultado_estudio_c9,
        estudio_gen_sod1 AS resultado_estudio_sod1
    ))
    WHERE label IS NULL
    UNION ALL
    SELECT 'datos_antro', row_no, field
    FROM std_feeding
    UNPIVOT INCLUDE NULLS (label FOR field IN (uso_peg, disfagia))
    WHERE label IS NULL
)
SELECT form_table, field, text AS raw_value,
    CASE
        WHEN refused.field IS NOT NULL THEN 'category'
        WHEN field LIKE 'fecha%' AND read_date(text) IS NULL THEN 'date'
        WHEN read_integer(text) IS NULL AND field IN (
            'nhc', 'lenguaje', 'salivacion', 'deglucion', 'escritura', 'cortar_sin_peg',
            'cortar_con_peg', 'vestido', 'cama', 'caminar', 'subir_escaleras', 'disnea',
            'ortopnea', 'insuficiencia_respiratoria'
        ) THEN 'integer'
        WHEN read_double(text) IS NULL AND field SIMILAR TO 'estatura|peso.*|imc_actual'
            THEN 'double'
        WHEN read_checkbox(text) IS NULL AND field SIMILAR TO '(motivo|sintomas|tipo)_.*'
            THEN 'boolean'
        WHEN read_yes_no(text) IS NULL AND field IN (
            'exitus', 'historia_familiar', 'historia_familiar_alzheimer',
            'historia_familiar_parkinson', 'historia_familiar_motoneurona',
            'deterioro_cognitivo', 'riluzol', 'indicacion_peg', 'portador_peg',
            'complicacion_peg', 'retirada', 'espesante', 'suplementacion_nutricional_oral',
            'suplementacion_nutricional_entera', 'restrenimiento', 'laxante',
            'patologia_respiratoria_previa', 'cpap', 'vmni_indicacion', 'portador_vmni',
            'retirada_vmni', 'polisomnografia', 'complicacion_vmni'
        ) THEN 'boolean'
    END AS target_type,
    count(*) AS n_rows,
    min(row_no) AS first_row_no
FROM raw_cells
LEFT JOIN refused_categories refused USING (form_table, row_no, field)
WHERE answer(text) IS NOT NULL AND target_type IS NOT NULL
GROUP BY ALL
