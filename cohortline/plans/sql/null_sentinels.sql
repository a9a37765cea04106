SELECT row_no, nullif(nullif(COLUMNS(* EXCLUDE (row_no)), '-'), 'NS/NC') FROM datos_clinicos
