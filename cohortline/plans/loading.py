"""Ingestion of a source snapshot into raw tables, organised by snapshot date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key
from cohortline.operators.columns import quoted
from cohortline.operators.rows import create_local_df, union_with_label
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.layout import BUCKETS
from cohortline.sources.schemas import FORM_SCHEMAS, SNAPSHOT_TABLES
from cohortline.sources.tables import Store


def unpivot_text_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot raw tables to one (``form_table``, ``field``, ``text``) row per text cell."""
    unpivoted = {
        name: df.unpivot(
            [], list(map(quoted, df.drop("row_no").columns)), "field", "text"
        )
        for name, df in tables.items()
    }
    return union_with_label("form_table", unpivoted)


def fill_missing_field_counts(
    counts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Zero-fill counts by ``form_table`` and ``field``, including the fields of empty tables."""
    field_keys = (
        (name, field)
        for name, df in tables.items()
        for field in df.drop("row_no").columns
    )
    fields_df = create_local_df(
        counts.sparkSession, field_keys, "form_table string, field string"
    )
    return fields_df.join(counts, ["form_table", "field"], "left").fillna(0)


def store_raw_tables(
    source: Registry,
    table_names: Sequence[str],
    store: Store,
    *,
    in_buckets: bool = True,
) -> dict[str, DataFrame]:
    """Check that all tables exist with their columns, then publish them under the snapshot date.

    Args:
        in_buckets: whether to bucket the patchable form tables by ID, so later jobs can apply
            patches without shuffling them. This costs a full shuffle on write, which does not pay
            off for a single run.
    """
    source.open(*table_names)

    def write_table(name: str) -> DataFrame:
        bucket_spec = BUCKETS.get(name) if in_buckets else None
        return store.table(f"{source.period.snapshot}/{name}", bucket_spec).write(
            source.raw(name)
        )

    return run_for_each_key(source.spark, table_names, write_table)


def load_registry_snapshot(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Load a snapshot's five form tables losslessly and return per-field load statistics.

    ``snapshot_dir`` is a folder of delimited text or Parquet files, or a JDBC URL. The raw tables
    are published under the snapshot date, overwriting any earlier load for that date. Correction
    tables in the source are also loaded, so other jobs can use the dated folder as their snapshot.
    """
    source = Registry(spark, snapshot_dir, period)
    table_names = [
        name
        for name in SNAPSHOT_TABLES
        if name in source.table_names.union(FORM_SCHEMAS)
    ]
    raw_tables = store_raw_tables(source, table_names, Store(spark, output_dir))
    form_tables = {name: raw_tables[name] for name in FORM_SCHEMAS}
    counts = (
        unpivot_text_cells(form_tables)
        .groupBy("form_table", "field")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("text")).alias("n_null"),
            F.count_if(F.col("text") == "").alias("n_empty"),
            F.sum(F.length("text")).alias("n_chars"),
        )
    )
    return fill_missing_field_counts(counts, form_tables)
