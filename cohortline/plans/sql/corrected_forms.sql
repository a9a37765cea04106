-- One map of cells per form, patched and with the impossible leap day repaired.
SELECT form_table, row_no,
    map_from_entries(list((
        field,
        if(form_table = 'datos_antro' AND field LIKE 'fecha%' AND text = '29-02-2015',
            '28-02-2015', text)
    ))) AS form
FROM (
    SELECT form_table, row_no, field, if(patch_no IS NULL, text, new_value) AS text
    FROM patchable_cells
    LEFT JOIN apply_patches USING (form_table, row_no, field)
)
GROUP BY ALL
