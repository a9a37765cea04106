SELECT row_no,
    without_markers(c.pid) AS pid,
    read_date(fecha_visita_datos_clinicos) AS fecha_primera_visita,
    read_date(fecha_diagnostico_ela) AS fecha_diagnostico,
    read_yes_no(historia_familiar) AS historia_familiar,
    read_yes_no(historia_familiar_motoneurona) AS historia_familiar_motoneurona,
    without_markers(historia_familiar_motoneurona_quien) AS historia_familiar_motoneurona_grado,
    read_yes_no(historia_familiar_alzheimer) AS historia_familiar_alzheimer,
    without_markers(historia_familiar_alzheimer_quien) AS historia_familiar_alzheimer_grado,
    read_yes_no(historia_familiar_parkinson) AS historia_familiar_parkinson,
    without_markers(historia_familiar_parkinson_quien) AS historia_familiar_parkinson_grado,
    without_markers(historia_familiar_cual) AS historia_familiar_otros,
    read_yes_no(deterioro_cognitivo) AS deterioro_cognitivo,
    without_markers(otros_antecedentes_de_interes) AS antecedentes_otros,
    resultado_estudio_cognitivo,
    without_markers(estudio_cognitivo_otros) AS resultado_estudio_cognitivo_otros,
    phenotype.* EXCLUDE (row_no),
    without_markers(fenotipo_al_exitus_otro) AS fenotipo_al_exitus_otro,
    answer(fumador) AS fumador,
    onset.* EXCLUDE (row_no),
    genes.* EXCLUDE (row_no),
    without_markers(estudio_genetico_otro) AS estudio_gen_otros,
    read_date(fecha_inicio_riluzol) AS fecha_inicio_riluzol,
    read_yes_no(riluzol) AS riluzol
FROM datos_clinicos c
JOIN std_cognition USING (row_no)
JOIN std_phenotype phenotype USING (row_no)
JOIN classify_onset onset USING (row_no)
JOIN extract_gene_results genes USING (row_no)
ANTI JOIN excluded_pids e ON e.pid = c.pid
