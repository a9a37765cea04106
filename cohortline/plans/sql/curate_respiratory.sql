SELECT row_no,
    answer(form.pid) AS pid,
    read_date(form.fecha_visita) AS fecha_visita,
    read_date(form.fecha_realizacion_polisomnografia) AS fecha_realizacion_polisomnografia,
    read_checkbox(form.sintomas_hipoventilacion_nocturna) AS sintomas_hipoventilacion_nocturna,
    read_checkbox(form.sintomas_tos) AS sintomas_tos,
    read_checkbox(form.tipo_patologia_respiratoria_intersticial)
        AS tipo_patologia_respiratoria_intersticial,
    read_yes_no(form.patologia_respiratoria_previa) AS patologia_respiratoria_previa,
    read_yes_no(form.cpap) AS cpap,
    read_yes_no(form.indicacion_vmni) AS indicacion_vmni,
    read_yes_no(form.portador_vmni) AS portador_vmni,
    read_yes_no(form.retirada_vmni) AS retirada_vmni,
    read_yes_no(form.polisomnografia) AS polisomnografia,
    read_yes_no(form.complicacion_vmni) AS complicacion_vmni,
    answer(form.pcf) AS pcf,
    answer(form.pim) AS pim,
    answer(form.sao2_media) AS sao2_media,
    answer(form.odi3) AS odi3,
    answer(form.sas_apneas_no_claramente_obstructivas) AS sas_apneas_no_claramente_obstructivas,
    form.cumplimiento_cpap AS cumplimiento_cpap,
    form.complicacion_vmni_cual AS complicacion_vmni_cual,
    pcf = '<60' AS pcf_por_debajo_del_umbral,
    pim = '<60' AS pim_por_debajo_del_umbral,
    sao2_media = '<90' AS sao2_media_por_debajo_del_umbral
FROM corrected_forms
WHERE form_table = 'fun_res'
