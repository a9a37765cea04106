"""Read registry snapshots and publish tables on any file system accessible to Spark."""
