SELECT row_no, measure, pid, fecha_visita,
    CASE
        WHEN (measure, text) IN (('pcf', '<60'), ('pim', '<60'), ('sao2_media', '<90'))
            THEN 'below_limit'
        WHEN read_double(text) IS NOT NULL THEN 'measured'
        ELSE 'unreadable'
    END AS status,
    CASE WHEN status = 'below_limit' THEN text[2:]::DOUBLE ELSE read_double(text) END AS reading
FROM curate_respiratory
UNPIVOT (text FOR measure IN (pcf, pim, sao2_media, odi3))
