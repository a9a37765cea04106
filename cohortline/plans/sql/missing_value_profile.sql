SELECT form_table, field,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (text = '') AS n_empty,
    count(*) FILTER (text = '-') AS n_dash,
    count(*) FILTER (text = 'NS/NC') AS n_ns_nc,
    count(answer(text)) AS n_answered,
    count(DISTINCT answer(text)) AS n_distinct
FROM raw_cells
GROUP BY ALL
