(CASE WHEN $cell BETWEEN DATE '2010-01-01' AND DATE '2023-02-24' THEN $cell END)
