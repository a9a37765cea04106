"""Statistical and machine-learning jobs.

Every pass over patients or forms is a Spark aggregation. Only the aggregate is collected to the
driver for the next fitting step. Its size depends on the model or date range, not the data volume.
"""
