SELECT form_table, column_name,
    CASE column_name
        WHEN 'fecha_visita_datos_antro' THEN 'fecha_visita'
        WHEN 'fecha_suplementacion_nutricional' THEN 'fecha_inicio_supl_oral'
        WHEN 'fecha_inicio_suplementacion_nutricional_entera' THEN 'fecha_inicio_supl_enteral'
        WHEN 'imc_actual' THEN 'imc'
        WHEN 'retirada' THEN 'retirada_peg'
        WHEN 'suplementacion_nutricional_oral' THEN 'supl_oral'
        WHEN 'suplementacion_nutricional_entera' THEN 'supl_enteral'
        WHEN 'restrenimiento' THEN 'estreñimiento'
        WHEN 'fecha_visita_fun_res' THEN 'fecha_visita'
        WHEN 'sintomas_sintomas_de_hipoventilacion_nocturna'
            THEN 'sintomas_hipoventilacion_nocturna'
        WHEN 'tipo_patologia_respiratoria_patologia_instersticial'
            THEN 'tipo_patologia_respiratoria_intersticial'
        WHEN 'vmni_indicacion' THEN 'indicacion_vmni'
        WHEN 'sas_apneas_no_claramanete_obstructivas' THEN 'sas_apneas_no_claramente_obstructivas'
        ELSE column_name
    END AS field
FROM (
    SELECT 'datos_antro' AS form_table, column_name FROM (DESCRIBE datos_antro)
    UNION ALL
    SELECT 'fun_res', column_name FROM (DESCRIBE fun_res)
)
WHERE column_name NOT IN ('row_no', 'id')
