SELECT form_table, row_no, pid, fecha_visita,
    caminar, kings_r, pcf, portador_vmni, peso, portador_peg
FROM (
    SELECT 'esc_val_ela' AS form_table, * FROM curate_functional
    UNION ALL BY NAME
    SELECT 'fun_res' AS form_table, * FROM curate_respiratory
    UNION ALL BY NAME
    SELECT 'datos_antro' AS form_table, * FROM curate_nutrition
)
