SELECT replace(field, 'estudio_gen_', '') AS gene,
    CASE historia_familiar_motoneurona
        WHEN true THEN 'familial' WHEN false THEN 'sporadic' ELSE 'unknown'
    END AS family_history,
    count(*) AS n_patients,
    count(result) AS n_tested,
    count(*) FILTER (result = 'Alterado') AS n_altered,
    avg((result = 'Alterado')::INT) AS altered_share
FROM current_clinical_forms
UNPIVOT INCLUDE NULLS (result FOR field IN (
    estudio_gen_c9, estudio_gen_sod1, estudio_gen_atxn2, estudio_gen_kennedy
))
GROUP BY ALL
