SELECT form_table, row_no, field, patch_no, text AS old_value, new_value
FROM patchable_cells
JOIN patches USING (form_table, id, field)
QUALIFY patch_no = max(patch_no) OVER (PARTITION BY form_table, row_no, field)
