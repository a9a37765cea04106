"""Read and write Parquet directories with their bucketing and sort order exposed to Catalyst.

Spark only gets this metadata from its catalog, so a directory is registered as an external table
while a read is planned or a write runs. The table is dropped afterwards.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.operators.columns import column
from cohortline.operators.places import BUCKET_KEY

# Spark's default limit.
MAX_BUCKETS = 100_000


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"cohortline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def bucket_count(schema: StructType) -> int | None:
    """Return the bucket count from the bucket key's metadata, or None if there is no bucket key."""
    return (
        schema[BUCKET_KEY].metadata["buckets"] if BUCKET_KEY in schema.names else None
    )


def write_buckets(df: DataFrame, path: str, **options) -> None:
    """Write rows partitioned by bucket key to an empty directory, one sorted file per bucket."""
    writer = df.write.bucketBy(bucket_count(df.schema), BUCKET_KEY).sortBy(BUCKET_KEY)
    with _external_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path, **options)


def read_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a bucketed directory, preserving the bucket key and field metadata."""
    bucket_clause = f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {bucket_count(schema)} BUCKETS"
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _external_table(spark) as table_name:
        schema_ddl = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        columns = (
            column(field.name).alias(field.name, metadata=field.metadata)
            for field in schema
        )
        return spark.table(table_name).select(*columns)
