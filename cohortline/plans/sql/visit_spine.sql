SELECT DISTINCT pid, fecha_visita FROM union_visit_forms
