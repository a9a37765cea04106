WITH forms AS (
    SELECT form_table, row_no,
        max(text) FILTER (field = 'id') AS id,
        list(text ORDER BY field)
            FILTER (field NOT IN ('id', 'created_datetime', 'updated_datetime')) AS content
    FROM raw_cells
    GROUP BY ALL
)
SELECT form_table, row_no,
    first_value(row_no) OVER copies AS kept_row_no,
    coalesce(id = first_value(id) OVER copies, false) AS same_id
FROM forms
WINDOW copies AS (PARTITION BY form_table, content ORDER BY row_no)
QUALIFY row_no <> kept_row_no
