-- DuckDB has no transliteration, so the folding covers accents and the usual European letters.
WITH closed AS (
    SELECT row_no,
        regexp_replace(without_markers(municipio_residencia), 'L''[\s\pZ]+', 'L''') AS name
    FROM pacientes
),
aliased AS (
    SELECT row_no,
        CASE name
            WHEN 'FERROL (2)' THEN 'FERROL'
            WHEN 'MOLÃƒÂ' || chr(141) || ' D''AVALL' THEN 'MOLI D''AVALL'
            WHEN 'PRAT DE LLOBREGAT' THEN 'EL PRAT DE LLOBREGAT'
            WHEN 'SANT JOAN DE VILATORRSANT JOAN DE VILASANT JOAN DE VILATORRADATORRADAADA'
                THEN 'SANT JOAN DE VILATORRADA'
            WHEN 'SANT SADURNÃ' || chr(141) || ' D''ANOIA' THEN 'SANT SADURNI D''ANOIA'
            WHEN 'SANT LLORENÃƒÆ’Ã¢â‚¬Â¡ D''HORTONS' THEN 'SANT LLORENÇ D''HORTONS'
            ELSE name
        END AS name
    FROM closed
)
SELECT row_no,
    array_to_string(list_transform(
        string_split(regexp_replace(name, '([\p{Latin}0-9])\p{Mn}+', '\1', 'g'), ''),
        lambda c: coalesce(
            map {
                'Æ': 'AE', 'æ': 'ae', 'Œ': 'OE', 'œ': 'oe', 'Ø': 'O', 'ø': 'o', 'Ł': 'L', 'ł': 'l',
                'ß': 'ss', '‘': '''', '’': ''''
            }[c],
            if(regexp_matches(c, '\p{Latin}'), strip_accents(c), c)
        )
    ), '') AS municipio_residencia
FROM aliased
