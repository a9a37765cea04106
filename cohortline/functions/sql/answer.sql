(CASE WHEN $cell NOT IN ('', '-', 'NS/NC') THEN $cell END)
