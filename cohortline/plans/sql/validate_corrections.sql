WITH counted AS (
    SELECT *,
        (
            SELECT count(DISTINCT row_no) FROM patchable_cells c
            WHERE c.form_table = p.form_table AND c.id = p.id
        ) AS n_matched,
        EXISTS (
            FROM patchable_fields f WHERE f.form_table = p.form_table AND f.field = p.field
        ) AS known_field
    FROM patches p
),
excluded AS (
    SELECT DISTINCT *,
        (
            SELECT count(*) FROM datos_clinicos c
            WHERE e.form_table = 'datos_clinicos' AND without_markers(c.pid) = e.pid
        ) AS n_matched
    FROM exclusions e
)
SELECT 'patch' AS kind, patch_no, form_table, id AS record_key,
    CASE
        WHEN form_table NOT IN ('datos_antro', 'fun_res') THEN 'unknown_table'
        WHEN NOT known_field THEN 'unknown_field'
        WHEN n_matched = 0 THEN 'unmatched'
        WHEN patch_no < max(patch_no) OVER (PARTITION BY form_table, id, field) THEN 'superseded'
        ELSE 'ok'
    END AS status,
    n_matched
FROM counted
UNION ALL
SELECT 'exclusion', NULL, form_table, pid,
    CASE
        WHEN form_table <> 'datos_clinicos' THEN 'unknown_table'
        WHEN n_matched = 0 THEN 'unmatched'
        ELSE 'ok'
    END,
    n_matched
FROM excluded
