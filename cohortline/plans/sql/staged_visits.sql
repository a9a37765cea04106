SELECT s.*, kings_visit
FROM scored_visits s
JOIN kings_stage k
    ON k.functional_row_no = s.functional_row_no
    AND k.nutrition_row_no IS NOT DISTINCT FROM s.nutrition_row_no
