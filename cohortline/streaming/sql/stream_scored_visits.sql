SELECT functional_row_no, nutrition_row_no, pid, fecha_visita, indicacion_peg, portador_peg,
    alsfrs_bulbar, alsfrs_fmotor, alsfrs_gmotor, alsfrs_resp, alsfrs_total, kings_visit, mitos
FROM staged_visits
