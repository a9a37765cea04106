WITH versions AS (
    FROM (
        SELECT *, DATE '2023-02-24' AS snapshot_date, false AS deleted FROM esc_val_ela
        UNION ALL BY NAME
        FROM esc_val_ela_updates
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_no, snapshot_date ORDER BY change_no DESC NULLS LAST
    )
)
SELECT row_no, snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY row_no ORDER BY snapshot_date) AS valid_to,
    change_no, pid, fecha_visita_esc_val_ela, total
FROM versions
QUALIFY NOT deleted
