FROM incremental_rescore
WHERE pid IN (
    SELECT pid FROM esc_val_ela_updates QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
