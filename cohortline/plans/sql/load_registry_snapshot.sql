SELECT form_table, field,
    count(*) AS n_rows,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (text = '') AS n_empty,
    coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM raw_cells
GROUP BY ALL
