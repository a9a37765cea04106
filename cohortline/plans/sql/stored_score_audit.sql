WITH compared AS (
    SELECT unnest(['total', 'total_bulbar', 'mitos']) AS measure,
        unnest([e.total, e.total_bulbar, e.mitos]) AS tally,
        unnest([alsfrs_total, alsfrs_bulbar, s.mitos])::BIGINT AS computed
    FROM scored_visits s
    JOIN esc_val_ela e ON e.row_no = s.functional_row_no
)
SELECT measure,
    CASE
        WHEN entered IS NULL THEN if(computed IS NULL, 'neither', 'only_computed')
        WHEN computed IS NULL THEN 'only_stored'
        ELSE ['stored_lower', 'equal', 'stored_higher'][2 + sign(entered - computed)]
    END AS outcome,
    count(*) AS n_rows,
    avg(abs(entered - computed)) AS mean_gap,
    max(abs(entered - computed)) AS max_gap
FROM (SELECT *, read_integer(tally) AS entered FROM compared)
GROUP BY ALL
