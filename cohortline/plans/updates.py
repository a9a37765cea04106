"""Jobs that incrementally update stored tables with assessment changes from later snapshots."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_concurrently
from cohortline.functions.scores import SCORES
from cohortline.operators import changes as change_log
from cohortline.operators.joins import semi_join, anti_join
from cohortline.operators.rows import union_by_name
from cohortline.registry import Registry, curation
from cohortline.registry.forms import FUNCTIONAL, UPDATES_TABLE, VISIT_FORMS
from cohortline.registry.layout import partition_by_form, partition_by_patient
from cohortline.registry.scoring import score_visits, table_wide_regions
from cohortline.registry.timeline import (
    PAIR_KEYS,
    PEG_FLAGS,
    order_sensitive_days,
    peg_answers,
    visit_days,
)
from cohortline.sources.schemas import AUDIT_COLUMNS
from cohortline.sources.storage import ScratchScope
from cohortline.sources.tables import Store, VersionedTable

# Scores are replaced per assessment, which spreads a skewed patient ID's rows over many tasks.
_SCORE_KEY = ("pid", "functional_row_no")
_SCORE_OUTPUT_COLUMNS = (
    *PAIR_KEYS,
    *curation.VISIT_KEYS,
    *PEG_FLAGS,
    *SCORES,
    "kings_c",
    "mitos",
)


def merge_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Merge a batch of changes, reading only the affected pages and writing only the changes."""
    existing_df = table.lookup(changes.select("row_no"))
    table.replace(change_log.unmerged_changes(existing_df, changes), ["row_no"])


def _split_into_batches(changes: DataFrame, batches: int) -> list[DataFrame]:
    """Split a change log into consecutive ``change_no`` ranges."""
    low, high = changes.agg(F.min("change_no"), F.max("change_no")).first()
    if low is None:
        return []
    bounds = sorted({low + (high + 1 - low) * i // batches for i in range(batches + 1)})
    return [
        changes.where(F.col("change_no").between(a, b - 1)) for a, b in pairwise(bounds)
    ]


def merge_form_updates(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 3
) -> DataFrame:
    """Merge assessment inserts, updates and deletes from later snapshots into the stored raw table.

    The table is initialized from the snapshot and rebuilt if the snapshot has changed. Each batch
    is committed separately, so an interrupted merge leaves a readable table. Batches are
    idempotent and can be applied in any order.
    """
    registry = Registry(spark, snapshot_dir)
    table = Store(spark, output_dir).table(
        "merged_assessments", partition_by_form(registry)
    )
    lineage = {"inputs": registry.fingerprint(FUNCTIONAL.table)}
    if table.properties() != lineage:
        table.write(
            change_log.as_changes(registry.raw(FUNCTIONAL.table)), properties=lineage
        )
    for batch in _split_into_batches(registry.raw(UPDATES_TABLE), batches):
        merge_changes(table, batch)
    return change_log.non_deleted_forms(table.read())


def snapshot_diff(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the assessments and fields that differ between the first and latest snapshots.

    Only forms in the change log can differ, so only those are compared.
    """
    registry = Registry(spark, snapshot_dir)
    changes = registry.raw(UPDATES_TABLE)
    old_df = semi_join(registry.raw(FUNCTIONAL.table), changes.select("row_no"))
    new_df = change_log.non_deleted_forms(change_log.latest_changes(changes))
    return change_log.compare_forms(old_df, new_df, ignore=AUDIT_COLUMNS).selectExpr(
        "row_no",
        "change_type",
        "changed_fields",
        "old.pid AS old_pid",
        "new.pid AS new_pid",
    )


def _changed_assessments(changes: DataFrame) -> DataFrame:
    return curation.functional(
        change_log.non_deleted_forms(change_log.latest_changes(changes))
    )


class _ScoreStore:
    """Stores scored visits and the snapshot's curated inputs, partitioned for incremental refresh.

    The inputs are written once. Only the scores change, so a refresh is a single atomic commit.
    """

    def __init__(self, registry: Registry, store: Store):
        self._registry = registry
        patient_layout = partition_by_patient(registry)
        day_layout = partition_by_patient(registry, "fecha_visita")
        self.scores = store.table("current_scores", patient_layout)
        self._assessments = store.table("rescoring/assessments", day_layout)
        self._answers = store.table("rescoring/peg_answers", patient_layout)
        self._owners = store.table("rescoring/owners", partition_by_form(registry))

    def start(self) -> None:
        """Curate and score the snapshot, unless all tables already match its fingerprint."""
        registry = self._registry
        fingerprint = registry.fingerprint(
            *(form.table for form in VISIT_FORMS), "patches"
        )
        tables = (self.scores, self._assessments, self._answers, self._owners)
        if all(table.properties().get("inputs") == fingerprint for table in tables):
            return
        lineage = {"inputs": fingerprint}
        assessments, answers = run_concurrently(
            registry.spark,
            lambda: self._assessments.write(registry.functional, properties=lineage),
            lambda: self._answers.write(
                peg_answers(registry.nutrition), properties=lineage
            ),
        )
        self._owners.write(
            assessments.select(*curation.VISIT_ORDER), properties=lineage
        )
        regions = table_wide_regions(assessments, answers, registry.respiratory)
        state = lineage | {"last_change": None, "regions": regions}
        self.scores.write(score_visits(assessments, answers, regions), properties=state)

    def _touched_places(self, changes: DataFrame, is_new: Column) -> DataFrame:
        """Return the old and new patient-day keys of each form with unapplied changes."""
        form_keys = changes.where(is_new).select("row_no")
        form_changes = semi_join(changes, form_keys)
        applied_changes = form_changes.where(~is_new)
        snapshot_keys = anti_join(
            self._owners.lookup(form_keys), applied_changes.select("row_no")
        )
        versions = [
            snapshot_keys,
            *map(_changed_assessments, (applied_changes, form_changes)),
        ]
        return union_by_name(
            version.select(*curation.VISIT_ORDER) for version in versions
        ).distinct()

    def refresh(self, changes: DataFrame) -> None:
        """Incrementally update the scores, given the full change log since the snapshot.

        The table stores the last applied change as a high-water mark, and only assessments that
        later changes can affect are rescored. It also stores the table-wide King's regions; a full
        recompute runs only if the changes alter those.
        """
        stored_state = self.scores.properties()
        (last_change,) = changes.agg(F.max("change_no")).first()
        if last_change == stored_state["last_change"]:
            return
        is_new = F.coalesce(
            F.col("change_no") > stored_state["last_change"], F.lit(True)
        )
        changed_keys = changes.select("row_no")
        upserts_df = _changed_assessments(changes)

        def apply_changes(snapshot_df: DataFrame) -> DataFrame:
            return union_by_name([anti_join(snapshot_df, changed_keys), upserts_df])

        def read_full_inputs() -> tuple[DataFrame, DataFrame]:
            return apply_changes(self._assessments.read()), self._answers.read()

        with ScratchScope() as scratch:
            affected_keys = scratch.store(self._touched_places(changes, is_new))
            answers = scratch.store(self._answers.lookup(affected_keys.select("pid")))
            days = scratch.store(
                semi_join(order_sensitive_days(answers), visit_days(affected_keys))
            )
            order_sensitive_df = semi_join(
                apply_changes(self._assessments.lookup(days)), days
            )
            independent_df = anti_join(
                semi_join(upserts_df, affected_keys.select("row_no")), days
            )
            affected_inputs = (
                scratch.store(union_by_name([order_sensitive_df, independent_df])),
                answers,
            )
            # A region that is affected in these assessments is affected table-wide.
            regions = table_wide_regions(*affected_inputs)
            if not all(regions.values()):
                regions = table_wide_regions(
                    *read_full_inputs(), self._registry.respiratory
                )

            state = stored_state | {"last_change": last_change, "regions": regions}
            if regions == stored_state["regions"]:
                stale_keys = affected_keys.withColumnRenamed(
                    "row_no", "functional_row_no"
                )
                self.scores.replace(
                    score_visits(*affected_inputs, regions),
                    _SCORE_KEY,
                    stale_keys,
                    state,
                )
            else:
                self.scores.write(
                    score_visits(*read_full_inputs(), regions), properties=state
                )


def _current_scores(registry: Registry, store: Store) -> VersionedTable:
    score_store = _ScoreStore(registry, store)
    score_store.start()
    score_store.refresh(registry.raw(UPDATES_TABLE))
    return score_store.scores


def incremental_rescore(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored scored visits after forms change, rescoring only the affected patients.

    The snapshot is curated and scored first if the output directory has no scores for it yet.
    Later refreshes read the change log and the affected patients' stored pages, but no raw forms.
    A refresh is atomic and idempotent.
    """
    scores = _current_scores(Registry(spark, snapshot_dir), Store(spark, output_dir))
    return scores.read().select(*_SCORE_OUTPUT_COLUMNS)


def changed_patient_histories(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all scored visits of patients with changes in the latest snapshot, for review.

    Visits are looked up in the table maintained by ``incremental_rescore``, which is first created
    or refreshed if needed. The lookup reads about one page per patient, regardless of table size.
    """
    registry = Registry(spark, snapshot_dir)
    scores = _current_scores(registry, Store(spark, output_dir))
    changes = registry.raw(UPDATES_TABLE)
    latest_changes = semi_join(
        changes, changes.agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    return scores.lookup(latest_changes.select("pid").dropna()).select(
        *_SCORE_OUTPUT_COLUMNS
    )
