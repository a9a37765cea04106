SELECT form_table, row_no, id, text, field
FROM (SELECT * RENAME (field AS column_name) FROM raw_cells)
JOIN patchable_fields USING (form_table, column_name)
JOIN raw_visits USING (form_table, row_no)
WHERE pid IS NOT NULL AND fecha IS NOT NULL
