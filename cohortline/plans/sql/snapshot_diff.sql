SELECT row_no,
    CASE WHEN a.row_no IS NULL THEN 'added' WHEN b.row_no IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', array_to_string(list_filter(
        json_keys(to_json(a)),
        lambda name: name NOT LIKE '%datetime'
            AND (to_json(a) ->> name) IS DISTINCT FROM (to_json(b) ->> name)
    ), ','), NULL) AS changed_fields,
    a.pid AS old_pid,
    b.pid AS new_pid
FROM esc_val_ela a
FULL JOIN merge_form_updates b USING (row_no)
WHERE change_type <> 'changed' OR changed_fields <> ''
