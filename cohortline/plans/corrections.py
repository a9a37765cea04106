"""Jobs that validate and apply manual corrections (patches and exclusions)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key
from cohortline.functions.parsing import read_date, read_timestamp_day
from cohortline.functions.text import first_matching_label
from cohortline.operators.columns import rename_columns
from cohortline.operators.joins import null_safe_join, anti_join
from cohortline.operators.patches import patch_trail
from cohortline.operators.rows import create_local_df, union_by_name, union_with_label
from cohortline.registry import DEFAULT_PERIOD, Period, Registry, curation
from cohortline.registry.corrections import (
    CorrectionError,
    check_corrections,
    check_patches,
    folders_holding,
    publish_corrected,
    report_failures,
)
from cohortline.registry.forms import FORMS, PATCHED_FORMS
from cohortline.sources.storage import materialise
from cohortline.sources.tables import Store

_YEAR_FIRST_PATTERN = r"\A *(\d{4})-(\d\d?)-(\d\d?)"
_YEAR_LAST_PATTERN = r"\A( *\d\d?- *\d\d?-) *(\d+)"


def validate_corrections(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate every patch and exclusion against the snapshot and return its status.

    Corrections that cannot be applied are written to a report and fail the job if ``strict`` is
    set. A patch overridden by a later one is marked ``superseded`` and is not a failure.
    """
    store = Store(spark, output_dir)
    statuses = check_corrections(Registry(spark, snapshot_dir))
    checked_df = store.write("checked_corrections", statuses)
    report_failures(checked_df, store.table("failed_corrections"), strict=strict)
    return checked_df


def apply_patches(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish the patched, still untyped nutrition and respiratory forms with an audit trail.

    Forms missing a patient ID or date are kept unpatched. Returns one row per overwritten cell.
    Patches that cannot be applied are reported and fail the job if ``strict`` is set.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    patches = registry.raw("patches")
    outputs, audit_trails = {}, {}
    for form in PATCHED_FORMS:
        (raw_df,) = registry.open_in_place(form.table)
        rejected_df = curation.rejected_visit_forms(registry.raw(form.table), form)
        missing_key_df = rename_columns(rejected_df, form.renames)
        patched_df = curation.patched_forms(raw_df, form, patches)
        outputs[f"patched/{form.table}"] = union_by_name(
            [patched_df, missing_key_df.drop("reason")]
        )
        keyed_df = curation.keyed_forms(raw_df, form)
        fields = curation.patchable_fields(raw_df, form)
        audit_trails[form.table] = patch_trail(
            keyed_df, curation.patches_for_form(patches, form), fields
        )
    outputs["patch_trail"] = union_with_label("form_table", audit_trails)

    published = publish_corrected(
        lambda: run_for_each_key(
            spark, outputs, lambda name: store.write(name, outputs[name])
        ),
        check_patches(registry),
        store.table("failed_patches"),
        strict=strict,
    )
    return published["patch_trail"]


def _candidate_dates(
    raw_date: Column, entry_date: Column, period: Period
) -> dict[str, Column]:
    """Return candidate repairs of an invalid visit date, keyed by rule, most reliable first."""
    hyphenated = F.translate(raw_date, "/", "-")
    day_and_month, raw_year = (
        F.regexp_extract(hyphenated, _YEAR_LAST_PATTERN, group) for group in (1, 2)
    )
    valid_years = F.lit(
        [str(year) for year in range(period.opening.year, period.snapshot.year + 1)]
    )

    def matches_raw_year(year: Column) -> Column:
        return (F.right(year, F.lit(2)) == raw_year) | (
            F.levenshtein(year, raw_year, 1) == 1
        )

    def build_dates(years: Column) -> Column:
        return F.transform(years, lambda year: read_date(F.concat(day_and_month, year)))

    matching_years = F.filter(valid_years, matches_raw_year)
    possible_dates = build_dates(
        F.when(F.size(matching_years) > 0, matching_years).otherwise(valid_years)
    )
    latest_before_entry = F.array_max(
        F.filter(possible_dates, lambda date: date <= entry_date)
    )
    has_invalid_year = ~F.array_contains(valid_years, raw_year)
    return {
        "slashes": read_date(hyphenated),
        "year_first": read_date(
            F.regexp_replace(raw_date, _YEAR_FIRST_PATTERN, "$3-$2-$1 ")
        ),
        "year_digits": F.when(
            has_invalid_year & (F.size(matching_years) == 1),
            F.get(build_dates(matching_years), 0),
        ),
        "year_of_entry": F.when(has_invalid_year, latest_before_entry),
    }


def suggest_date_patches(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Suggest patches for unparseable or implausible visit dates, for staff to review.

    Slash-separated and year-first dates are reparsed in those formats. An out-of-range year is
    repaired if it is the two-digit form of a valid year or one edit away from one. If the year is
    still ambiguous, the latest candidate date on or before the form's entry date is chosen. Forms
    are skipped if their date already has a patch or no rule yields a plausible date.
    """
    registry = Registry(spark, snapshot_dir, period)
    forms = {
        f.table: curation.keyed_forms(registry.raw(f.table), f) for f in PATCHED_FORMS
    }
    raw_date = F.col("fecha_visita")
    entry_date = read_timestamp_day(F.col("created_datetime")).alias("entered")
    candidates = _candidate_dates(raw_date, F.col("entered"), period)
    rule = first_matching_label((period.covers(name), name) for name in candidates)
    suggested_date = F.coalesce(*map(period.plausible, candidates))
    existing_patches = registry.raw("patches").where(F.col("field") == "fecha_visita")
    invalid_df = (
        union_with_label("form_table", forms)
        .select(
            "form_table",
            "row_no",
            "id",
            raw_date,
            read_date(raw_date).alias("as_typed"),
            entry_date,
        )
        .where(F.isnotnull("id") & period.plausible("as_typed").isNull())
    )
    suggestions = materialise(invalid_df.withColumns(candidates)).where(
        suggested_date.isNotNull()
    )
    return anti_join(suggestions, existing_patches.select("form_table", "id")).select(
        "form_table",
        "row_no",
        "id",
        F.lit("fecha_visita").alias("field"),
        raw_date.alias("old_value"),
        F.date_format(suggested_date, "dd-MM-yyyy").alias("new_value"),
        rule.alias("rule"),
    )


def _purge_counts(
    before_df: DataFrame, after_df: DataFrame, pids: DataFrame
) -> DataFrame:
    """Count each form table's rows before and after a purge, and those deleted for ``pids``."""
    combined_df = union_with_label("state", {"before": before_df, "after": after_df})
    is_before = F.col("state") == "before"
    is_excluded = F.isnotnull("listed")
    return (
        null_safe_join(
            combined_df, pids.distinct().withColumn("listed", F.lit(True)), ["pid"]
        )
        .groupBy("form_table")
        .agg(
            F.count_if(is_before).alias("n_before"),
            F.count_if(is_before & is_excluded).alias("n_deleted"),
            F.count_distinct(F.when(is_before & is_excluded, F.col("pid"))).alias(
                "n_patients_deleted"
            ),
            F.count_if(~is_before).alias("n_after"),
        )
    )


def purge_excluded_patients(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the excluded patients from stored copies of all five form tables.

    If the output folder has no copy of this snapshot's table yet, the rows are filtered out during
    the copy, so an interrupted run leaves none of them behind. The snapshot is never modified.
    Afterwards, every file of every table version is scanned. Folders from earlier runs are not
    removed; if one still contains an excluded patient, the job fails and reports its path for
    whoever is responsible for data retention.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    pids = curation.excluded_pids(registry.raw("exclusions"))
    tables = {form.table: store.table(form.table) for form in FORMS}
    lineage = {name: {"inputs": registry.fingerprint(name)} for name in tables}

    def read_current(name: str) -> DataFrame:
        is_up_to_date = tables[name].properties() == lineage[name]
        return tables[name].read() if is_up_to_date else registry.raw(name)

    def purge_table(name: str) -> DataFrame:
        return tables[name].write(
            anti_join(before[name], pids), properties=lineage[name]
        )

    def union_pids(dfs: dict[str, DataFrame]) -> DataFrame:
        return union_with_label(
            "form_table", {n: df.select("pid") for n, df in dfs.items()}
        )

    before = run_for_each_key(spark, tables, read_current)
    after = run_for_each_key(spark, tables, purge_table)
    names_df = create_local_df(spark, [(name,) for name in tables], "form_table string")
    counts = names_df.join(
        _purge_counts(union_pids(before), union_pids(after), pids), "form_table", "left"
    )
    report = store.write("purge_report", counts.fillna(0))
    if folders := folders_holding(pids, [table.folder for table in tables.values()]):
        raise CorrectionError(f"excluded patients remain in {', '.join(folders)}")
    return report
