WITH answers AS (
    SELECT field, label FROM curate_patients
    UNPIVOT (label FOR field IN (situacion_laboral_al_inicio, estudios))
    UNION ALL
    SELECT field, label FROM curate_clinical
    UNPIVOT (label FOR field IN (fumador, fenotipo_al_diagnostico, fenotipo_al_exitus))
    UNION ALL
    SELECT 'uso_peg', uso_peg FROM curate_nutrition
),
declared AS (
    SELECT field, unnest(levels) AS label, generate_subscripts(levels, 1) AS level_no
    FROM (
        VALUES
            ('estudios', [
                'Otros', 'Analfabeto', 'Primarios incompletos', 'Primarios completos',
                'Secundarios', 'Formacion profesional', 'Universitarios', 'Doctorado'
            ]),
            ('uso_peg', [
                'Hidratacion', 'Hidratacion + Medicacion',
                'Hidratacion + Medicacion + Nutricion parcial', 'Nutricion completa'
            ])
    ) categories (field, levels)
)
SELECT field, label, (row_number() OVER (PARTITION BY field ORDER BY label))::INTEGER AS level_no,
    false AS is_ordered, count(*) AS n_rows
FROM answers
WHERE field NOT IN ('estudios', 'uso_peg')
GROUP BY field, label
UNION ALL
SELECT field, label, level_no::INTEGER, true,
    (SELECT count(*) FROM answers a WHERE a.field = d.field AND a.label = d.label)
FROM declared d
