WITH worded AS (
    SELECT *,
        list_transform(
            note_tokens(estudio_genetico_otro),
            lambda token: regexp_extract_all(upper(token), '[\pL\pM\p{Nd}_]+')
        ) AS token_words,
        flatten(token_words) AS words,
        flatten(list_filter(token_words, lambda w: 'ATXN2' IN w)) AS atxn2_words
    FROM datos_clinicos
)
SELECT row_no,
    if(resultado_estudio_c9 IN ('Normal', 'Alterado'), resultado_estudio_c9, NULL)
        AS estudio_gen_c9,
    if(resultado_estudio_sod1 IN ('Normal', 'Alterado'), resultado_estudio_sod1, NULL)
        AS estudio_gen_sod1,
    CASE
        WHEN 'NORMAL' IN atxn2_words THEN 'Normal'
        WHEN atxn2_words && ['INTERMEDI', 'INTERMEDIA', 'INTERMEDIO'] THEN 'Alterado'
    END AS estudio_gen_atxn2,
    CASE
        WHEN words @> ['KENNEDY', 'NORMAL'] THEN 'Normal'
        WHEN words @> ['KENNEDY', 'POSITIVO'] THEN 'Alterado'
    END AS estudio_gen_kennedy
FROM worded
