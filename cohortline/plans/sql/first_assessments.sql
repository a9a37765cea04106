SELECT f.* EXCLUDE (kings_r), mitos
FROM curate_functional f
JOIN mitos_stage USING (row_no)
QUALIFY rank() OVER (PARTITION BY f.pid ORDER BY f.fecha_visita NULLS LAST) = 1
