"""Streaming jobs that keep patient timelines up to date regardless of form arrival order.

State is kept in tables partitioned by patient rather than in the streaming state store, where one
task handles all rows of a key. Each batch is reduced first, then reads only the pages it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.scores import ITEMS, SCORES
from cohortline.operators.carry import day_order
from cohortline.operators.joins import filter_outside_spans, anti_join
from cohortline.operators.rows import filter_by_year, union_by_name, union_with_label
from cohortline.registry import Registry, cohorts
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.forms import FUNCTIONAL, NUTRITION, PATIENTS, VISIT_FORMS
from cohortline.registry.layout import partition_by_patient, partition_by_timeline
from cohortline.registry.scoring import with_scores
from cohortline.registry.timeline import (
    PAIR_KEYS,
    PEG_FLAGS,
    affected_spans,
    assessments_with_peg_state,
    peg_answers,
)
from cohortline.sources.layouts import COMPACT_PARQUET_OPTIONS
from cohortline.sources.storage import ScratchScope, materialised
from cohortline.sources.tables import VersionedTable
from cohortline.streaming.feed import REPLAY_SOURCE, Feed, StreamJob

_VISIT_TABLES = tuple(form.table for form in VISIT_FORMS)


def stream_visit_spine(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Append each patient-day once, when its first form of any type arrives."""
    job = StreamJob(spark, snapshot_dir, output_dir, feed)
    spine = job.store.table(
        "live_visit_spine", partition_by_patient(job.snapshot, "fecha_visita")
    )

    def append_new_visits(batch: Registry, _: int) -> None:
        with materialised(batch.visit_spine) as visits:
            spine.append(
                anti_join(visits, spine.lookup(visits)) if spine.exists() else visits
            )

    return job.each_arrival("live_visit_spine", _VISIT_TABLES, append_new_visits)


def stream_first_visit_cohort(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY_SOURCE,
    year: int = cohorts.REPORT_YEAR,
) -> DataFrame:
    """Maintain a year's first-visit report. A late-arriving earlier visit can remove a patient."""
    job = StreamJob(spark, snapshot_dir, output_dir, feed)
    name = f"live_first_visit_cohort_{year}"
    partition_spec = partition_by_patient(job.snapshot)
    report, first_visits, identifiers = (
        job.store.table(table, partition_spec)
        for table in (name, f"earliest_visits_{year}", "identifiers")
    )

    def update_cohort(batch: Registry, _: int) -> None:
        with ScratchScope() as scratch:
            updates = scratch.store(cohorts.earliest_visits(batch.visit_days))
            if first_visits.exists():
                existing = first_visits.lookup(updates.select("pid"))
                merged = cohorts.earliest_visits(union_by_name([updates, existing]))
                updates = scratch.store(anti_join(merged, existing))
            cohort_visits = filter_by_year(updates, "fecha_visita", year)
            report_rows = cohorts.identify(
                cohort_visits, identifiers.lookup(cohort_visits.select("pid"))
            )
            # Write the report first, so a retried batch detects the same changed patients.
            report.replace(report_rows, ["pid"], cleared=updates)
            first_visits.replace(updates, ["pid"])

    lineage = {"inputs": job.snapshot.fingerprint(PATIENTS.table)}
    if identifiers.properties() != lineage:
        patients = job.snapshot.patients.select("pid", "nhc", "cip")
        if first_visits.exists():
            report.write(
                cohorts.identify(
                    filter_by_year(first_visits.read(), "fecha_visita", year), patients
                )
            )
        identifiers.write(patients, properties=lineage)
    return job.each_arrival(name, _VISIT_TABLES, update_cohort)


def _merge_patient_states(states: DataFrame) -> DataFrame:
    """Aggregate to one state per patient. Answers sort in form order, so the max is the latest."""
    latest_values = (F.max(name).alias(name) for name in (*PEG_FLAGS, "last_visit"))
    return states.groupBy("pid").agg(*latest_values, F.sum("n_forms").alias("n_forms"))


def stream_peg_state(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Maintain each patient's current feeding-tube (PEG) state and references to its source forms.

    Forms are ordered by visit date, undated forms last, rather than by arrival. Each patient's
    state is a single fixed-size row.
    """
    job = StreamJob(spark, snapshot_dir, output_dir, feed)
    table = job.store.table("live_peg_state", partition_by_patient(job.snapshot))
    day = day_order("fecha_visita").alias("day")
    state_columns = {
        flag: F.when(
            F.isnotnull(flag), F.struct(day, "row_no", F.col(flag).alias("answer"))
        )
        for flag in PEG_FLAGS
    } | {"last_visit": F.col("fecha_visita"), "n_forms": F.lit(1)}

    def update_state(batch: Registry, batch_id: int) -> None:
        if table.properties().get("last_batch") == batch_id:
            return
        with materialised(
            _merge_patient_states(batch.nutrition.withColumns(state_columns))
        ) as states:
            existing = [table.lookup(states.select("pid"))] if table.exists() else []
            merged = _merge_patient_states(union_by_name([states, *existing]))
            table.replace(merged, ["pid"], properties={"last_batch": batch_id})

    select_exprs = []
    for flag in PEG_FLAGS:
        select_exprs += [
            f"{flag}.answer AS {flag}",
            f"{flag}.row_no AS {flag.replace('_peg', '_row_no')}",
        ]
    current_states = job.each_arrival("live_peg_state", [NUTRITION.table], update_state)
    return current_states.selectExpr("pid", *select_exprs, "n_forms", "last_visit")


def _forms_to_rescore(
    scoring_inputs: VersionedTable,
    new_forms: DataFrame,
    batch_id: int,
    scratch: ScratchScope,
) -> tuple[DataFrame, DataFrame]:
    """Return the assessments that the new forms may affect, and their patients' nutrition forms.

    Stored assessments are read only for the affected date ranges, so the cost of a hot key such as
    a catch-all patient depends on what changed rather than on its full history.
    """
    is_nutrition = F.col("form_table") == NUTRITION.table
    lookup_keys = new_forms.select("pid", F.lit(NUTRITION.table).alias("form_table"))
    answers = scratch.store(scoring_inputs.lookup(lookup_keys))
    new_assessments = new_forms.where(~is_nutrition)
    spans = scratch.store(
        affected_spans(new_assessments, new_forms.where(is_nutrition), answers)
    )
    affected = scoring_inputs.lookup_spans(
        spans.withColumn("form_table", F.lit(FUNCTIONAL.table))
    )
    # The new assessments are already stored, so those within the spans would be duplicated.
    # Filtering on batch_no deduplicates them without a join, provided the table has that column.
    if "batch_no" in affected.columns:
        to_rescore = union_by_name(
            [
                affected.where(~F.equal_null("batch_no", F.lit(batch_id))),
                new_assessments,
            ]
        )
    else:
        to_rescore = union_by_name(
            [
                affected,
                filter_outside_spans(new_assessments, spans, day_order("fecha_visita")),
            ]
        )
    return scratch.store(to_rescore.select("row_no", *VISIT_KEYS, *ITEMS)), answers


def stream_scored_visits(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY_SOURCE,
) -> DataFrame:
    """Score incoming assessments, and rescore them when a late-arriving form changes PEG state.

    Each batch upserts only the scored rows that it can affect.
    """
    job = StreamJob(spark, snapshot_dir, output_dir, feed)
    scoring_inputs = job.store.table(
        "scoring_inputs", partition_by_timeline(job.snapshot, "form_table")
    )
    scores = job.store.table("live_scored_visits", partition_by_patient(job.snapshot))

    def rescore(batch: Registry, batch_id: int) -> None:
        inputs = {
            FUNCTIONAL.table: batch.functional.select("row_no", *VISIT_KEYS, *ITEMS),
            NUTRITION.table: peg_answers(batch.nutrition),
        }
        new_forms = union_with_label("form_table", inputs).withColumn(
            "batch_no", F.lit(batch_id)
        )
        if scoring_inputs.properties().get("last_batch") != batch_id:
            new_forms = scoring_inputs.append(new_forms, {"last_batch": batch_id})
        with ScratchScope(**COMPACT_PARQUET_OPTIONS) as scratch:
            forms = _forms_to_rescore(scoring_inputs, new_forms, batch_id, scratch)
            pairs = assessments_with_peg_state(*forms, stored=True)
            output_columns = (
                *PAIR_KEYS,
                *VISIT_KEYS,
                *PEG_FLAGS,
                *SCORES,
                "kings_visit",
                "mitos",
            )
            scores.replace(
                with_scores(pairs).select(*output_columns), ["pid", "functional_row_no"]
            )

    return job.each_arrival(
        "live_scored_visits", [FUNCTIONAL.table, NUTRITION.table], rescore
    )
