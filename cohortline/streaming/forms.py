"""Form-level streaming jobs: curation, data entry monitoring and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.parsing import read_date, read_timestamp_day
from cohortline.operators.changes import as_changes, update_version_history
from cohortline.operators.rows import union_with_label
from cohortline.registry import DEFAULT_PERIOD, Period
from cohortline.registry.curation import VISIT_KEYS, rejected_visit_forms
from cohortline.registry.forms import FUNCTIONAL, NUTRITION, UPDATES_TABLE, VISIT_FORMS
from cohortline.registry.layout import partition_by_form
from cohortline.registry.timeline import PEG_FLAGS
from cohortline.streaming.feed import REPLAY_SOURCE, Feed, StreamJob

LATE_AFTER_DAYS = 30


def stream_curate_nutrition(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Curate incoming nutrition forms, quarantining those without a patient or a date.

    Patches are applied regardless of when their form arrives. The table stores all curated
    columns; only the main ones are returned.
    """
    job = StreamJob(spark, snapshot_dir, output_dir, feed)
    registry = job.arriving(NUTRITION.table)
    outputs = job.append(
        {
            "live_nutrition": registry.nutrition,
            "nutrition_quarantine": rejected_visit_forms(
                registry.raw(NUTRITION.table), NUTRITION
            ),
        }
    )
    output_columns = (
        "fecha_indicacion_peg",
        "estatura",
        "peso",
        "imc",
        *PEG_FLAGS,
        "uso_peg",
        "disfagia",
    )
    return outputs["live_nutrition"].select("row_no", *VISIT_KEYS, *output_columns)


def stream_entry_activity(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Count total, undated, late and future-dated forms per form table and week of entry."""
    job = StreamJob(spark, snapshot_dir, output_dir, feed)
    registry = job.arriving(*(form.table for form in VISIT_FORMS))
    entries = {
        form.table: registry.raw(form.table).select(
            "created_datetime",
            F.col(form.raw_name("fecha_visita")).alias("fecha_visita"),
        )
        for form in VISIT_FORMS
    }
    delay_days = F.datediff("entered", "visited")
    weekly_counts = (
        union_with_label("form_table", entries)
        .select(
            "form_table",
            read_timestamp_day(F.col("created_datetime")).alias("entered"),
            read_date(F.col("fecha_visita")).alias("visited"),
        )
        .groupBy("form_table", F.trunc("entered", "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_forms"),
            F.count_if(F.isnull("visited")).alias("n_undated"),
            F.count_if(delay_days > LATE_AFTER_DAYS).alias("n_late"),
            F.count_if(delay_days < 0).alias("n_future"),
        )
    )
    return job.upsert("entry_activity", weekly_counts, ["form_table", "week_start"])


def stream_form_history(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY_SOURCE,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Maintain an SCD Type 2 history of assessments from the change stream.

    The stored history includes all form columns and deletes, so ``forms_as_of`` can rebuild any
    past snapshot from it. Returns the validity intervals of all versions except deletes.
    """
    job = StreamJob(spark, snapshot_dir, output_dir, feed)
    history = job.store.table("assessment_history", partition_by_form(job.snapshot))

    def initialise_history(forms: DataFrame, lineage: dict) -> None:
        initial_versions = as_changes(forms, period.snapshot)
        history.write(
            initial_versions.withColumn("valid_to", F.lit(None).cast("date")),
            properties=lineage,
        )

    def merge_changes(changes: DataFrame, _: int) -> None:
        existing_versions = history.lookup(changes.select("row_no"))
        history.replace(update_version_history(existing_versions, changes), ["row_no"])

    job.start_from(history, FUNCTIONAL.table, initialise_history)
    versions = job.each_batch(
        "assessment_history",
        job.arriving(UPDATES_TABLE).raw(UPDATES_TABLE),
        merge_changes,
    )
    output_columns = (
        "valid_to",
        "change_no",
        "pid",
        FUNCTIONAL.raw_name("fecha_visita"),
        "total",
    )
    valid_from = F.col("snapshot_date").alias("valid_from")
    return versions.where(~F.col("deleted")).select(
        "row_no", valid_from, *output_columns
    )
