FROM curate_clinical
WHERE pid IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY pid)
