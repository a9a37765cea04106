SELECT row_no,
    coalesce(labels[fenotipo_al_diagnostico], answer(fenotipo_al_diagnostico))
        AS fenotipo_al_diagnostico,
    coalesce(labels[fenotipo_al_exitus], answer(fenotipo_al_exitus)) AS fenotipo_al_exitus
FROM (
    SELECT *,
        map {
            'Atrofia Muscular Progresiva (AMP)': 'AMP',
            'Esclerosis Lateral Primaria (ELP)': 'ELP',
            'Parálisis bulbar progresiva': 'PBP',
            'Flail arm': 'Flail-Arm',
            'Flail leg': 'Flail-Leg',
            'Hemipléjica (Mills)': 'Hemiplejica',
            'Monomiélica': 'Monomielica',
            'Pseudopolineurítica': 'Pseudopolineuritica'
        } AS labels
    FROM datos_clinicos
)
