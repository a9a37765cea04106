(CASE
    WHEN $cell = 'No' THEN 'No'
    WHEN $cell IN ('Sí sólidos', 'Solidos') THEN 'Solidos'
    WHEN $cell IN ('Sí líquidos', 'Liquidos') THEN 'Liquidos'
    WHEN $cell IN ('Sí líquidos y sólidos', 'Mixta') THEN 'Mixta'
END)
