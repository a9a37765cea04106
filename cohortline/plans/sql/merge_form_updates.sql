SELECT * EXCLUDE (change_no, snapshot_date, deleted)
FROM (FROM esc_val_ela UNION ALL BY NAME FROM esc_val_ela_updates)
QUALIFY deleted IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY row_no ORDER BY snapshot_date DESC NULLS LAST, change_no DESC
)
