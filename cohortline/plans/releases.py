"""Jobs that republish the annual reports at fixed paths as weekly snapshots update the assessments."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key, run_concurrently
from cohortline.operators.changes import apply_changes
from cohortline.operators.joins import semi_join, anti_join
from cohortline.operators.rows import (
    date_literal,
    filter_by_year,
    union_by_name,
    union_with_label,
)
from cohortline.plans.reports import report_of_year
from cohortline.registry import DEFAULT_PERIOD, Period, Registry, cohorts, curation
from cohortline.registry.forms import FUNCTIONAL, UPDATES_TABLE
from cohortline.registry.timeline import visit_days
from cohortline.sources.releases import ReleasedReport
from cohortline.sources.schemas import SNAPSHOT_TABLES
from cohortline.sources.storage import ScratchScope
from cohortline.sources.tables import Store

# Output directory prefix for each report; the year is appended as a suffix.
REPORT_PATHS = {
    "diagnosed_cohort": "als-diagnosed",
    "first_visit_cohort": "als-firstvisits",
    "kennedy_visits_report": "kennedy-visits",
    "ame_visits_report": "ame-visits",
}

_ROW_COLUMNS = ("pid", "nhc", "cip", "report_date")


class _ReportBuilder:
    """Build a year's reports as of a given date.

    The snapshot is parsed once, and the report inputs from forms with no change records are
    materialised up front. Each release then curates only the changed assessments.
    """

    def __init__(self, registry: Registry, year: int, scratch: ScratchScope):
        registry.open(*SNAPSHOT_TABLES, UPDATES_TABLE)
        self._changes = registry.raw(UPDATES_TABLE)
        self._year = year
        self._scratch = scratch
        forms = registry.raw(FUNCTIONAL.table)
        changed_keys = self._changes.select("row_no")
        unchanged_registry = registry.with_tables(
            {FUNCTIONAL.table: anti_join(forms, changed_keys)}
        )
        visit_date = F.col("fecha_visita")
        # Visits in prior years only show that a patient is not new, so collapse them to one date.
        unchanged_visits = unchanged_registry.visit_days.where(
            F.year(visit_date) <= year
        ).withColumn(
            "fecha_visita", F.greatest(visit_date, date_literal(date(year, 1, 1)) - 1)
        )
        cases_by_report = {
            "kennedy_visits_report": cohorts.kennedy_patients(registry.clinical),
            "ame_visits_report": cohorts.ame_patients(registry.clinical),
        }
        inputs = (
            semi_join(forms, changed_keys),
            unchanged_visits.distinct(),
            registry.patients.select("pid", "nhc", "cip"),
            filter_by_year(
                registry.clinical["pid", "fecha_diagnostico"], "fecha_diagnostico", year
            ),
            union_with_label("report", cases_by_report),
        )
        materialised_dfs = run_concurrently(
            registry.spark, *(partial(scratch.store, df) for df in inputs)
        )
        self._originals, self._days, self._patients, self._diagnoses, self._cases = (
            materialised_dfs
        )

    def as_of(self, as_of_date: date) -> dict[str, DataFrame]:
        """Return the four sorted reports after applying changes dated on or before ``as_of_date``."""
        changes = self._changes.where(
            F.col("snapshot_date") <= date_literal(as_of_date)
        )
        updated_assessments = curation.functional(
            apply_changes(self._originals, changes)
        )
        visits = union_by_name(
            [self._days, self._scratch.store(visit_days(updated_assessments))]
        )
        events_by_report = {
            "diagnosed_cohort": cohorts.diagnoses(self._diagnoses, self._patients),
            "first_visit_cohort": cohorts.first_visits(visits, self._patients),
        }
        for name in ("kennedy_visits_report", "ame_visits_report"):
            cases = self._cases.where(F.col("report") == name)
            events_by_report[name] = cohorts.visits_of(
                cases, visits.distinct(), self._patients
            )
        return {
            name: report_of_year(df, self._year)
            for name, df in events_by_report.items()
        }


def _release_report(
    store: Store, path: str, report: DataFrame, release_date: date
) -> DataFrame:
    """Publish a report and its diff; return each row's count in the current and previous releases."""
    released_report = ReleasedReport(store.folder, path)
    current = released_report.publish(report, release_date)
    versions = {
        "n_now": current,
        "n_previous": released_report.before(release_date, report.schema),
    }
    row_counts = (
        union_with_label(
            "version", {name: df.toDF(*_ROW_COLUMNS) for name, df in versions.items()}
        )
        .groupBy(*_ROW_COLUMNS)
        .agg(*(F.count_if(F.col("version") == name).alias(name) for name in versions))
    )
    stored_counts = store.write(f"release_rows/{release_date}/{path}", row_counts)
    delta = F.col("n_now") - F.col("n_previous")
    change_type = F.when(delta > 0, "added").otherwise("withdrawn").alias("change")
    changes = stored_counts.where(delta != 0).select(
        change_type, *_ROW_COLUMNS, F.abs(delta).alias("n_rows")
    )
    store.write(f"release_changes/{release_date}/{path}", changes, file_format="csv")
    return stored_counts


def _release_all(
    registry: Registry, store: Store, dates: Sequence[date], year: int
) -> DataFrame:
    def publish_release(release_date: date, reports: dict[str, DataFrame]) -> DataFrame:
        def publish_report(name: str) -> DataFrame:
            return _release_report(
                store, f"{REPORT_PATHS[name]}-{year}", reports[name], release_date
            )

        row_counts = run_for_each_key(registry.spark, reports, publish_report)
        standard_counts = union_with_label(
            "report", {n: row_counts[n] for n in cohorts.STANDARD_REPORTS}
        )
        return standard_counts.select(
            date_literal(release_date).alias("release_date"), "*"
        )

    with ScratchScope() as scratch:
        builder = _ReportBuilder(registry, year, scratch)
        return union_by_name(publish_release(day, builder.as_of(day)) for day in dates)


def release_reports(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    release_date: date = DEFAULT_PERIOD.snapshot,
    year: int = cohorts.REPORT_YEAR,
) -> DataFrame:
    """Publish the year's four reports at their fixed paths, applying changes up to ``release_date``.

    Rows added or withdrawn since the previous release are written under ``release_changes/``. The
    job is idempotent and safe to rerun after an interruption. Returns each distinct row of the
    diagnosis, first-visit and Kennedy reports, with its count in the current and previous releases.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    return _release_all(registry, store, [release_date], year)


def release_weekly_reports(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    year: int = cohorts.REPORT_YEAR,
) -> DataFrame:
    """Backfill ``release_reports`` for the base snapshot date and each later snapshot date, in order."""
    registry = Registry(spark, snapshot_dir, period)
    store = Store(spark, output_dir)
    later_updates = registry.raw(UPDATES_TABLE).where(
        F.col("snapshot_date") > date_literal(period.snapshot)
    )
    update_dates = sorted(
        day for (day,) in later_updates.select("snapshot_date").distinct().collect()
    )
    return _release_all(registry, store, [period.snapshot, *update_dates], year)
