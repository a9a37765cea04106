"""Multi-job pipelines that build reports and analyses from raw snapshots or curated tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key
from cohortline.operators.rows import (
    explode_variants,
    create_local_df,
    union_with_label,
)
from cohortline.plans.batch import as_curated, publish_registry
from cohortline.plans.form_quality import chronology_violations
from cohortline.plans.loading import store_raw_tables
from cohortline.plans.outcomes import survival_by_onset
from cohortline.plans.progression import fit_slopes
from cohortline.plans.reports import export_report
from cohortline.registry import DEFAULT_PERIOD, Period, Registry, cohorts
from cohortline.registry.scoring import score_visits
from cohortline.registry.views import CURATED_TABLES
from cohortline.sources.schemas import SNAPSHOT_TABLES
from cohortline.sources.tables import Store


def source_to_reports(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    year: int = cohorts.REPORT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline from raw forms and correction lists to the four annual reports.

    Nothing is published unless all seven tables exist with their required columns. They are stored
    under the snapshot date, and the curated tables and reports are built from that copy. Invalid
    corrections are reported and skipped, or fail the run if ``strict`` is set. Returns the rows of
    the diagnosis, first-visit and Kennedy reports, read back from the written files.
    """
    source_registry = Registry(spark, snapshot_dir, period)
    store = Store(spark, output_dir)
    store_raw_tables(source_registry, SNAPSHOT_TABLES, store, in_buckets=False)
    ingested_registry = Registry(
        spark, f"{store.folder.path}/{period.snapshot}", period
    )
    publish_registry(ingested_registry, store, year, strict=strict)
    curated_dfs = map(store.read, ("curate_clinical", "visit_spine", "curate_patients"))
    export_report(store, "ame_visits_report", cohorts.ame_visits(*curated_dfs), year)
    columns = ("pid", "nhc", "cip", "report_date")
    reports = {
        n: store.read(f"{n}_{year}").toDF(*columns) for n in cohorts.STANDARD_REPORTS
    }
    return union_with_label("report", reports)


def publish_from_curated(
    spark: SparkSession,
    curated_dir: str,
    output_dir: str,
    year: int = cohorts.REPORT_YEAR,
    period: Period = DEFAULT_PERIOD,
) -> dict[str, DataFrame]:
    """Write the annual reports, the date audit and the main analyses from stored curated tables.

    Returns the eight outputs by name, read back from storage. The curated tables are not modified.

    Raises:
        FileNotFoundError: before anything is written, if a curated table is missing or incomplete.
    """
    registry = Registry(spark, curated_dir, period)
    store = Store(spark, output_dir)
    for name in CURATED_TABLES:
        registry.curated(name)
    reports = cohorts.standard_reports(
        registry.patients, registry.clinical, registry.visit_spine
    )

    def write_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        def write_table(name: str) -> DataFrame:
            if name in reports:
                return export_report(store, name, tables[name], year)
            return store.write(name, tables[name])

        return run_for_each_key(spark, tables, write_table)

    base_tables = {
        "chronology_violations": chronology_violations(
            spark, curated_dir, period=period
        ),
        "patient_summary": registry.patient_summary,
        "daily_scores": registry.daily_scores,
    }
    outputs = write_tables(reports | base_tables)
    analyses = {
        "progression_slopes": fit_slopes(
            outputs["daily_scores"].where(F.isnotnull("alsfrs_total"))
        ),
        "survival_curves": survival_by_onset(outputs["patient_summary"]),
    }
    return outputs | write_tables(analyses)


def _field_value_columns(name: str, dtype: str) -> dict[str, Column]:
    """Return a field as a string for distinct counts and as a number for control totals."""
    amount = {"string": F.length, "date": F.unix_date}.get(dtype, F.col)(name)
    value = F.lit(None) if dtype == "double" else F.col(name)
    return {"value": value.cast("string"), "amount": amount.cast("double")}


def _control_totals(spark: SparkSession, outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for every field of every output, including empty outputs."""
    unpivoted_dfs = {
        output: df.select(
            explode_variants(
                "field", {n: _field_value_columns(n, dtype) for n, dtype in df.dtypes}
            )
        )
        for output, df in outputs.items()
    }
    metrics_df = (
        union_with_label("output_name", unpivoted_dfs)
        .groupBy("output_name", "field")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("amount")).alias("n_null"),
            F.count_distinct("value").alias("n_distinct"),
            F.sum("amount").alias("total"),
        )
    )
    fields = [(output, *field) for output, df in outputs.items() for field in df.dtypes]
    return (
        create_local_df(spark, fields, "output_name string, field string, kind string")
        .join(metrics_df, ["output_name", "field"], "left")
        .fillna(0)
        .withColumn(
            "n_distinct", F.when(F.col("kind") != "double", F.col("n_distinct"))
        )
        .drop("kind")
    )


def reports_from_curated(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    year: int = cohorts.REPORT_YEAR,
) -> DataFrame:
    """Build the reports, an audit and the main analyses using only stored curated tables.

    ``snapshot_dir`` is either the output of ``run_registry_batch`` or a raw snapshot, which is
    first curated into ``output_dir/curated`` for later runs to reuse. Returns the row count, null
    count, distinct count and control total for every field of the eight outputs.
    """
    store = Store(spark, output_dir)
    curated_dir = as_curated(Registry(spark, snapshot_dir, period), store).snapshot_dir
    outputs = publish_from_curated(spark, curated_dir, store.folder.path, year, period)
    return _control_totals(spark, outputs)


def rescore_curated_visits(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore the stored curated assessments, for example after a scoring rule changes.

    The assessments keep their bucketing and only the narrow PEG state table is shuffled, so the
    output is unordered. ``snapshot_dir`` is either the output of ``run_registry_batch`` or a raw
    snapshot, which is first curated into ``output_dir/curated``.
    """
    registry = as_curated(Registry(spark, snapshot_dir), Store(spark, output_dir))
    inputs = (
        registry.functional_in_place,
        registry.nutrition,
        registry.table_wide_regions,
    )
    return score_visits(*inputs).drop("kings_visit")
