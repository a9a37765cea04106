SELECT 'esc_val_ela' AS form_table, row_no, id, pid,
    fecha_visita_esc_val_ela AS fecha, created_datetime
FROM esc_val_ela
UNION ALL
SELECT 'datos_antro', row_no, id, pid, fecha_visita_datos_antro, created_datetime FROM datos_antro
UNION ALL
SELECT 'fun_res', row_no, id, pid, fecha_visita_fun_res, created_datetime FROM fun_res
