SELECT row_no,
    CASE
        WHEN estudio_cognitivo IN (
            'Otros', 'Normal', 'DCL-Cognitivo', 'DCL-Conductual', 'DCL-Mixto', 'DTA', 'DFT'
        ) THEN estudio_cognitivo
        ELSE map {
            'Deterioro Cognitivo Leve cognitivo (DCL cognitivo)': 'DCL-Cognitivo',
            'Deterioro Cognitivo Leve conductual (DCL conductual)': 'DCL-Conductual',
            'Deterioro Cognitivo Leve mixto (DCL mixto)': 'DCL-Mixto',
            'Demencia frontotemporal': 'DFT',
            'Demencia tipo alzheimer': 'DTA'
        }[estudio_cognitivo]
    END AS resultado_estudio_cognitivo
FROM datos_clinicos
