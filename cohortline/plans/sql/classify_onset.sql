SELECT row_no,
    CASE
        WHEN tokens && ['MMSS', 'EESS'] THEN 'MMSS'
        WHEN tokens && ['MMII', 'EEII'] THEN 'MMII'
        WHEN tokens && ['AMBAS', 'MMSS Y MMII', 'AMBAS IZQUIERDA'] THEN 'MMSS+MMII'
        WHEN regexp_matches(note, 'GENERALIZAD[OA]') THEN 'MMSS+MMII'
        WHEN 'BULBAR' IN tokens THEN 'Bulbar'
        WHEN regexp_matches(note, 'RESPIRATORI[OA]') THEN 'Respiratoria'
    END AS patron_debilidad_inicial,
    CASE
        WHEN 'BMN' IN tokens THEN 'MNS+MNI'
        WHEN tokens && ['UMN->BMN', 'UMN'] THEN 'MNS'
        WHEN 'LMN' IN tokens THEN 'MNI'
    END AS afectacion_motoneurona_inicial,
    CASE
        WHEN 'PREDOMINIO UMN' IN tokens THEN 'MNS'
        WHEN 'PREDOMINIO LMN' IN tokens THEN 'MNI'
        WHEN tokens && [
            'NINGUN PREDOMINIO', 'NINGUN PREDOMINIO+EXTRAPIRAMIDAL',
            'PREDOMINIO LMN EN MMSS y PREDOMINIO UMN EN MMSS'
        ] THEN 'Ninguno'
        WHEN 'UMN' IN tokens THEN 'MNS'
        WHEN 'LMN' IN tokens THEN 'MNI'
    END AS predominio_motoneurona_inicial
FROM (
    SELECT row_no, distribucion_al_inicio AS note, note_tokens(distribucion_al_inicio) AS tokens
    FROM datos_clinicos
)
