WITH noted AS (
    SELECT row_no, nullif(greatest(read_double(form.imc), 0), 0) AS by_hand
    FROM corrected_forms
    WHERE form_table = 'datos_antro'
),
heights AS (
    SELECT *,
        last_value(if(estatura BETWEEN 100 AND 250, estatura, NULL) IGNORE NULLS) OVER (
            PARTITION BY pid ORDER BY fecha_visita NULLS LAST, row_no
        ) AS height,
        if(peso > 0, peso, NULL) / ((height / 100) * (height / 100)) AS computed
    FROM curate_nutrition
    JOIN noted USING (row_no)
    WHERE pid IS NOT NULL
)
SELECT row_no, pid, fecha_visita, peso, height AS estatura,
    coalesce(by_hand, two_decimals(computed)) AS imc,
    CASE
        WHEN by_hand IS NOT NULL OR (computed IS NOT NULL AND h.estatura = height) THEN 'form'
        WHEN computed IS NOT NULL THEN 'carried_height'
    END AS imc_source
FROM heights h
