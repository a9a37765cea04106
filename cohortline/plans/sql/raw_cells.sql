FROM (SELECT 'pacientes' AS form_table, * FROM pacientes)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (form_table, row_no))))
UNION ALL
FROM (SELECT 'datos_clinicos' AS form_table, * FROM datos_clinicos)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (form_table, row_no))))
UNION ALL
FROM (SELECT 'datos_antro' AS form_table, * FROM datos_antro)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (form_table, row_no))))
UNION ALL
FROM (SELECT 'fun_res' AS form_table, * FROM fun_res)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (form_table, row_no))))
UNION ALL
FROM (SELECT 'esc_val_ela' AS form_table, * FROM esc_val_ela)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (form_table, row_no))))
