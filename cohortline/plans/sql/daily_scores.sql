SELECT pid, fecha_visita, functional_row_no,
    (dense_rank() OVER (PARTITION BY pid ORDER BY fecha_visita))::INT AS visit_no,
    alsfrs_bulbar, alsfrs_fmotor, alsfrs_gmotor, alsfrs_resp, alsfrs_total, kings_visit, mitos
FROM staged_visits
WHERE pid IS NOT NULL AND plausible(fecha_visita) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pid, fecha_visita ORDER BY functional_row_no DESC, nutrition_row_no DESC
)
