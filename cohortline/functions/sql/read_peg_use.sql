(CASE
    WHEN $cell = 'Hidratacion' THEN 'Hidratacion'
    WHEN $cell IN ('HidratacionMeditacion', 'Hidratacion + Medicacion')
        THEN 'Hidratacion + Medicacion'
    WHEN $cell IN (
        'HidratacionMedicaciónNutricionParcial', 'Hidratacion + Medicacion + Nutricion parcial'
    ) THEN 'Hidratacion + Medicacion + Nutricion parcial'
    WHEN $cell IN ('NutricionCompleta', 'Nutricion completa') THEN 'Nutricion completa'
END)
