"""A registry snapshot and the tables derived from it."""

import hashlib
from collections.abc import Callable, Mapping
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key, run_concurrently
from cohortline.functions.scores import kings_stage
from cohortline.operators.columns import move_columns
from cohortline.operators.places import without_places
from cohortline.registry import curation, scoring, timeline
from cohortline.registry.forms import (
    CLINICAL,
    FUNCTIONAL,
    NUTRITION,
    PATIENTS,
    RESPIRATORY,
)
from cohortline.registry.period import DEFAULT_PERIOD, Period
from cohortline.registry.summary import summarise_patients
from cohortline.sources.schemas import FORM_SCHEMAS, SNAPSHOT_TABLES
from cohortline.sources.snapshot import is_jdbc_url, locate_table, read_in_place
from cohortline.sources.storage import Location, materialise
from cohortline.sources.tables import Store

CURATED_TABLES = (
    "curate_patients",
    "curate_clinical",
    "curate_nutrition",
    "curate_respiratory",
    "curate_functional",
    "visit_spine",
    "scored_visits",
)


class SnapshotMismatchError(ValueError):
    """Raised when stored tables that must share a snapshot were built from different ones."""


def _stored_view(name: str) -> Callable[[Callable], cached_property]:
    """Make a view read the stored table ``name`` if the registry's directory is curated."""

    def decorator(build_view: Callable) -> cached_property:
        @wraps(build_view)
        def wrapper(registry: "Registry") -> DataFrame:
            return (
                registry.curated(name) if registry.is_curated else build_view(registry)
            )

        return cached_property(wrapper)

    return decorator


class Registry:
    """Lazy views of a snapshot. A table is opened only when a view needs it.

    Args:
        snapshot_dir: a directory containing either the raw tables or the curated tables written by
            ``run_registry_batch``. Curated tables are not parsed or patched again.
        period: the range of plausible event dates.
        tables: raw tables that override those in the directory, such as streams or database reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot_dir: str,
        period: Period = DEFAULT_PERIOD,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.snapshot_dir = snapshot_dir
        self.period = period
        self._tables = dict(tables or {})
        self._origins: set[str] = set()

    @cached_property
    def table_names(self) -> set[str]:
        """The table names in the directory, or the form table names for a JDBC source."""
        if is_jdbc_url(self.snapshot_dir):
            return set(FORM_SCHEMAS)
        return {
            name.partition(".")[0]
            for name in Location(self.spark, self.snapshot_dir).names()
        }

    @cached_property
    def is_curated(self) -> bool:
        """Whether the directory contains curated tables instead of raw forms."""
        names = self.table_names
        return names.isdisjoint(FORM_SCHEMAS) and not names.isdisjoint(CURATED_TABLES)

    def curated(self, name: str, *, in_place: bool = False) -> DataFrame:
        """Read a stored curated table, keeping its bucket key if ``in_place`` is set.

        Raises:
            FileNotFoundError: if the table is missing or its write never completed.
            SnapshotMismatchError: if an interrupted run replaced only some of the tables read.
        """
        table = Store(self.spark, self.snapshot_dir).table(name)
        self._origins |= {table.properties().get("inputs")} - {None}
        if len(self._origins) > 1:
            raise SnapshotMismatchError(
                f"the run that wrote {self.snapshot_dir} is unfinished"
            )
        return table.read_in_place() if in_place else table.read()

    def open_in_place(self, *names: str) -> list[DataFrame]:
        """Like ``open``, but bucketed tables keep their bucket key for patching."""
        unopened = [name for name in names if name not in self._tables]
        read = partial(read_in_place, self.spark, self.snapshot_dir)
        self._tables |= run_for_each_key(self.spark, unopened, read)
        return [self._tables[name] for name in names]

    def open(self, *names: str) -> list[DataFrame]:
        """Open raw tables concurrently. Each runs a small job to validate its columns."""
        return list(map(without_places, self.open_in_place(*names)))

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Registry":
        """Return a copy of this snapshot with the given raw tables replaced."""
        return Registry(
            self.spark, self.snapshot_dir, self.period, self._tables | dict(tables)
        )

    def with_stored_answers(self, *columns: str) -> "Registry":
        """Return this snapshot prepared for a job that reads both these columns and the spine.

        Each visit table with any of the answer columns is patched and parsed once, then
        materialised with only its keys and those columns. Curated tables are used unchanged.
        """
        if self.is_curated:
            return self

        def materialise_answers(forms: DataFrame) -> DataFrame:
            answer_columns = [name for name in columns if name in forms.columns]
            projected = forms.select(*curation.VISIT_ORDER, *answer_columns)
            return materialise(projected) if answer_columns else projected

        tasks = (
            partial(materialise_answers, forms) for forms in self.visit_forms.values()
        )
        functional, respiratory, nutrition = run_concurrently(self.spark, *tasks)
        copy = self.with_tables({})
        copy.functional, copy.respiratory, copy.nutrition = (
            functional,
            respiratory,
            nutrition,
        )
        return copy

    def _open_ahead(self, *names: str) -> None:
        if not self.is_curated:
            self.open(*names)

    def raw(self, name: str) -> DataFrame:
        """Return a single raw table."""
        return self.open(name)[0]

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes when the files of any of these raw tables change."""
        fingerprints = [
            locate_table(self.spark, self.snapshot_dir, name).fingerprint()
            for name in names
        ]
        return hashlib.sha256(repr(fingerprints).encode()).hexdigest()

    def size(self, *names: str) -> int:
        """Return the total size of these raw tables in bytes, ignoring any that are missing."""
        existing_names = self.table_names.intersection(names)
        return sum(
            locate_table(self.spark, self.snapshot_dir, name).size()
            for name in existing_names
        )

    @cached_property
    def raw_forms(self) -> dict[str, DataFrame]:
        """The five raw form tables, keyed by name."""
        return dict(zip(FORM_SCHEMAS, self.open(*FORM_SCHEMAS), strict=True))

    @_stored_view("curate_patients")
    def patients(self) -> DataFrame:
        """Curated registration forms."""
        return curation.patients(self.raw(PATIENTS.table))

    @_stored_view("curate_clinical")
    def clinical(self) -> DataFrame:
        """Curated clinical forms, without the excluded patients."""
        return curation.clinical(*self.open(CLINICAL.table, "exclusions"))

    @_stored_view("curate_nutrition")
    def nutrition(self) -> DataFrame:
        """Curated nutrition forms."""
        return curation.nutrition(*self.open_in_place(NUTRITION.table, "patches"))

    @_stored_view("curate_respiratory")
    def respiratory(self) -> DataFrame:
        """Curated respiratory forms."""
        return curation.respiratory(*self.open_in_place(RESPIRATORY.table, "patches"))

    @_stored_view("curate_functional")
    def functional(self) -> DataFrame:
        """Curated assessments."""
        return curation.functional(self.raw(FUNCTIONAL.table))

    @cached_property
    def functional_in_place(self) -> DataFrame:
        """Assessments for scoring. Stored ones keep their bucket key to avoid a shuffle."""
        if self.is_curated:
            return self.curated("curate_functional", in_place=True)
        return self.functional

    @cached_property
    def visit_forms(self) -> dict[str, DataFrame]:
        """The three curated visit tables, keyed by raw table name."""
        self._open_ahead(
            FUNCTIONAL.table, RESPIRATORY.table, NUTRITION.table, "patches"
        )
        return {
            FUNCTIONAL.table: self.functional,
            RESPIRATORY.table: self.respiratory,
            NUTRITION.table: self.nutrition,
        }

    @cached_property
    def visit_days(self) -> DataFrame:
        """Patient and date of every curated visit form, including duplicates."""
        return timeline.visit_days(*self.visit_forms.values())

    @_stored_view("visit_spine")
    def visit_spine(self) -> DataFrame:
        """Distinct patient-days with a form of any type."""
        return self.visit_days.distinct()

    @cached_property
    def table_wide_regions(self) -> dict[str, bool | None]:
        """The region flags that ``kings_c`` applies to all visits. This runs a short Spark job."""
        return scoring.table_wide_regions(*self.visit_forms.values())

    @cached_property
    def scored_visits(self) -> DataFrame:
        """Assessments with forward-filled PEG state, scores and both variants of King's stage."""
        if self.is_curated:
            staged = self.curated("scored_visits").withColumn(
                "kings_visit", kings_stage()
            )
            return move_columns(staged, ["kings_visit"], after="kings_c")
        answers = timeline.peg_answers(self.visit_forms[NUTRITION.table])
        # Scoring reads the PEG answers twice, so materialise them to patch and parse only once.
        inputs = run_concurrently(
            self.spark, lambda: materialise(answers), lambda: self.table_wide_regions
        )
        return scoring.score_visits(self.functional, *inputs)

    @cached_property
    def counted_scores(self) -> DataFrame:
        """Scored visits without ``kings_c``. Each row represents ``n_pairs`` identical rows."""
        self._open_ahead(FUNCTIONAL.table, NUTRITION.table, "patches")
        pairs = timeline.assessments_by_peg_state(
            self.functional_in_place, self.nutrition
        )
        return scoring.with_scores(pairs)

    @cached_property
    def daily_scores(self) -> DataFrame:
        """The last assessment of each patient-day within the plausible period."""
        self._open_ahead(FUNCTIONAL.table, NUTRITION.table, "patches")
        return scoring.score_days(self.functional, self.nutrition, self.period)

    @cached_property
    def daily_totals(self) -> DataFrame:
        """The daily scores that have an ALSFRS-R total."""
        return self.daily_scores.where(F.isnotnull("alsfrs_total"))

    @cached_property
    def patient_summary(self) -> DataFrame:
        """One row per registered patient."""
        self._open_ahead(*SNAPSHOT_TABLES)
        return summarise_patients(
            self.patients, self.clinical, self.visit_spine, self.period
        )

    @cached_property
    def diagnosed_patients(self) -> DataFrame:
        """The summaries of patients with a plausible date of diagnosis."""
        return self.patient_summary.where(F.isnotnull("fecha_diagnostico"))

    @cached_property
    def followed_patients(self) -> DataFrame:
        """The summaries of patients whose time from diagnosis to end of follow-up is known."""
        return self.patient_summary.where(F.isnotnull("follow_up_days"))
