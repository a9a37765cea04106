SELECT * EXCLUDE (caminar, kings_r)
FROM union_visit_forms
WHERE form_table IN ('datos_antro', 'fun_res')
