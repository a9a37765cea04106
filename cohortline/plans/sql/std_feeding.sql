SELECT *,
    list_position([
        'Hidratacion', 'Hidratacion + Medicacion', 'Hidratacion + Medicacion + Nutricion parcial',
        'Nutricion completa'
    ], uso_peg) AS uso_peg_rank
FROM (
    SELECT row_no, read_dysphagia(disfagia) AS disfagia, read_peg_use(uso_peg) AS uso_peg
    FROM datos_antro
)
