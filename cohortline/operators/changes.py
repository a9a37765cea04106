"""Apply a change data capture (CDC) log to a table of forms, regardless of arrival order.

A change record has ``change_no``, ``snapshot_date`` and ``deleted``, followed by the full form,
keyed by ``row_no``. The change with the latest snapshot date takes precedence, with ties broken by
the highest change number. Deletes are kept as tombstones, so that an older, late-arriving change
cannot restore a deleted form.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.operators.columns import quoted
from cohortline.operators.rows import date_literal, latest_rows, union_by_name

CHANGE_COLUMNS = ("change_no", "snapshot_date", "deleted")

_PRECEDENCE = ("snapshot_date", "change_no")


def as_changes(forms: DataFrame, snapshot_date: date | None = None) -> DataFrame:
    """Convert forms to unnumbered change records. Without a date, any real change supersedes them."""
    snapshot_date_col = (
        date_literal(snapshot_date) if snapshot_date else F.lit(None).cast("date")
    )
    return forms.select(
        F.lit(None).cast("bigint").alias("change_no"),
        snapshot_date_col.alias("snapshot_date"),
        F.lit(False).alias("deleted"),
        "*",
    )


def non_deleted_forms(changes: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the change metadata columns."""
    return changes.where(~F.col("deleted")).drop(*CHANGE_COLUMNS)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate to the latest change for each form."""
    return latest_rows(changes, ["row_no"], _PRECEDENCE)


def apply_changes(forms: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the forms after applying all upserts and deletes."""
    latest_df = latest_changes(changes)
    return union_by_name(
        [forms.join(latest_df, "row_no", "anti"), non_deleted_forms(latest_df)]
    )


def unmerged_changes(stored_changes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each form's latest change, unless the stored change is at least as recent."""
    merged_versions = stored_changes.where(F.isnotnull("change_no")).select(
        "row_no", F.struct(*_PRECEDENCE).alias("_merged")
    )
    return (
        latest_changes(changes)
        .join(merged_versions, "row_no", "left")
        .where(F.isnull("_merged") | (F.struct(*_PRECEDENCE) > F.col("_merged")))
        .drop("_merged")
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one version per form and snapshot, valid until the next version.

    Changes are deduplicated first, so the window sees at most one row per form and snapshot,
    however often the form was changed.
    """
    versions = latest_rows(changes, ["row_no", "snapshot_date"], ["change_no"])
    next_snapshot = F.lead("snapshot_date").over(
        Window.partitionBy("row_no").orderBy("snapshot_date")
    )
    return versions.withColumn("valid_to", next_snapshot)


def update_version_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild the full version history of a set of forms from their existing history and changes."""
    return build_version_history(union_by_name([history.drop("valid_to"), changes]))


def forms_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Reconstruct the table as of a date from the output of ``build_version_history``."""
    has_started = F.col("snapshot_date") <= date_literal(as_of_date)
    not_ended = F.isnull("valid_to") | (F.col("valid_to") > date_literal(as_of_date))
    return non_deleted_forms(history.where(has_started & not_ended)).drop("valid_to")


def compare_forms(
    old_df: DataFrame, new_df: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the forms that were added, removed or changed, with the names of the changed columns.

    Each side of a form is returned as a struct, ``old`` or ``new``, which is null if it is absent.
    """
    compared_cols = old_df.drop("row_no", *ignore).columns
    form_struct = F.struct(*map(quoted, compared_cols))
    before, after = F.col("old"), F.col("new")
    changed_fields = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in compared_cols
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_df.select("row_no", form_struct.alias("old"))
        .join(new_df.select("row_no", form_struct.alias("new")), "row_no", "full")
        .where(~before.eqNullSafe(after))
        .select(
            "row_no",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            before,
            after,
        )
    )
