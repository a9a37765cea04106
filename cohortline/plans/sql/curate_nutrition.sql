WITH typed AS (
    SELECT row_no,
        without_markers(form.pid) AS pid,
        read_date(form.fecha_visita) AS fecha_visita,
        read_date(form.fecha_inicio_supl_oral) AS fecha_inicio_supl_oral,
        read_date(form.fecha_inicio_supl_enteral) AS fecha_inicio_supl_enteral,
        read_date(form.fecha_indicacion_peg) AS fecha_indicacion_peg,
        read_date(form.fecha_complicacion_peg) AS fecha_complicacion_peg,
        read_double(form.estatura) AS estatura,
        read_double(form.peso) AS peso,
        read_double(form.peso_premorbido) AS peso_premorbido,
        read_double(form.peso_colocacion_peg) AS peso_colocacion_peg,
        read_double(form.imc) AS imc,
        read_yes_no(form.indicacion_peg) AS indicacion_peg,
        read_yes_no(form.portador_peg) AS portador_peg,
        read_yes_no(form.complicacion_peg) AS complicacion_peg,
        read_yes_no(form.retirada_peg) AS retirada_peg,
        read_yes_no(form.espesante) AS espesante,
        read_yes_no(form.supl_oral) AS supl_oral,
        read_yes_no(form.supl_enteral) AS supl_enteral,
        read_yes_no(form.estreñimiento) AS estreñimiento,
        read_yes_no(form.laxante) AS laxante,
        read_checkbox(form.motivo_indicacion_disfagia) AS motivo_indicacion_disfagia,
        read_checkbox(form.motivo_indicacion_peso) AS motivo_indicacion_peso,
        read_peg_use(form.uso_peg) AS uso_peg,
        read_dysphagia(form.disfagia) AS disfagia
    FROM corrected_forms
    WHERE form_table = 'datos_antro'
)
SELECT * EXCLUDE (computed) REPLACE (coalesce(imc, two_decimals(computed)) AS imc)
FROM (SELECT *, peso / ((estatura / 100) * (estatura / 100)) AS computed FROM typed)
