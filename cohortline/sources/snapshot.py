"""Read the raw tables of a registry snapshot from files or from a database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators.columns import column, require_columns
from cohortline.operators.places import BUCKET_KEY, without_places
from cohortline.sources.delimited import read_delimited
from cohortline.sources.schemas import SCHEMAS
from cohortline.sources.storage import Location
from cohortline.sources.tables import VersionedTable


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Rename and cast declared columns to match the table's schema, and cast the rest to string.

    Raises:
        MissingColumnsError: if a declared column is missing. Matching is case-insensitive.
    """
    declared_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    require_columns([name.lower() for name in rows.columns], declared_types, table)
    target_dtypes = [
        (
            (name.lower(), declared_types[name.lower()])
            if name.lower() in declared_types
            else (name, "string")
        )
        for name in rows.columns
    ]
    if target_dtypes == rows.dtypes:
        return rows
    mappings = zip(rows.columns, target_dtypes, strict=True)
    return rows.select(
        *(
            column(old_name).cast(dtype).alias(new_name)
            for old_name, (new_name, dtype) in mappings
        )
    )


def locate_table(spark: SparkSession, snapshot_dir: str, table: str) -> Location:
    """Find ``<table>.parquet``, ``<table>.csv`` or a published table ``<table>``, in that order."""
    for suffix in (".parquet", ".csv", ""):
        location = Location(spark, f"{snapshot_dir}/{table}{suffix}")
        if location.exists():
            return location
    raise FileNotFoundError(f"{snapshot_dir} has no table {table}")


def is_jdbc_url(snapshot_dir: str) -> bool:
    """Return whether the snapshot location is a JDBC URL rather than a folder."""
    return str(snapshot_dir).startswith("jdbc:")


def _read_files(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    location = locate_table(spark, snapshot_dir, table)
    if location.path.endswith(".parquet"):
        return spark.read.parquet(location.path)
    if location.path.endswith(".csv"):
        return read_delimited(spark, location.path, SCHEMAS[table])
    return VersionedTable(location).read_in_place()


def read_with_source_schema(
    spark: SparkSession, snapshot_dir: str, table: str
) -> DataFrame:
    """Read one table from a snapshot folder, preserving its source column names and types."""
    return without_places(_read_files(spark, snapshot_dir, table))


def read_in_place(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """Like ``read_table``, but keep the bucketing columns of a validated, bucketed table."""
    if is_jdbc_url(snapshot_dir):
        return read_database_table(spark, snapshot_dir, table)
    rows = _read_files(spark, snapshot_dir, table)
    return rows if BUCKET_KEY in rows.columns else conform_to_schema(rows, table)


def read_table(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """Read one raw table from a snapshot folder or a JDBC URL, and validate its schema."""
    return without_places(read_in_place(spark, snapshot_dir, table))


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    order_column: str = "rowid",
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one form table over JDBC in parallel, range-partitioned by ``order_column``.

    Args:
        order_column: a unique integer column or pseudo-column, which becomes ``row_no``.
        connections: the number of partitions to read concurrently.
        properties: JDBC connection properties.
    """
    properties = dict(properties or {})
    bounds_query = f"(SELECT MIN({order_column}) AS lo, MAX({order_column}) AS hi FROM {table}) limits"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    row_no_query = f"(SELECT t.{order_column} AS row_no, t.* FROM {table} t) numbered"
    rows = spark.read.jdbc(
        url,
        table if order_column == "row_no" else row_no_query,
        column="row_no",
        lowerBound=int(lower_bound or 0),
        upperBound=int(upper_bound or 0) + 1,
        numPartitions=connections,
        properties=properties,
    )
    return conform_to_schema(rows, table)
