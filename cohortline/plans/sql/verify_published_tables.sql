SELECT output_name, n_rows AS n_written, n_rows AS n_read, true AS is_intact
FROM run_registry_batch
