"""Jobs that align visits on patient timelines and score them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions import scores
from cohortline.operators.carry import attach_nearest, forward_fill
from cohortline.operators.rows import earliest_rows
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.timeline import (
    PAIR_KEYS,
    PAIR_ORDER,
    full_timeline,
    pair_sort_keys,
)
from cohortline.sources.tables import Store

# Valid adult height range in centimetres. Forms also contain zeros and heights in metres.
PLAUSIBLE_HEIGHT_CM = (100, 250)


def visit_spine(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the follow-up table: one row per patient-day with a visit form of any type."""
    spine = Registry(spark, snapshot_dir).visit_spine
    return Store(spark, output_dir).write("visit_spine", spine)


def peg_state_timeline(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Join assessments and nutrition forms on every visit day and forward-fill the PEG state.

    A later "no" overrides a "yes", and undated forms inherit the patient's latest state.
    """
    registry = Registry(spark, snapshot_dir)
    return full_timeline(registry.functional, registry.nutrition, registry.respiratory)


def scored_visits(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all assessments with forward-filled PEG state, ALSFRS-R scores, King's and MiToS stage.

    An assessment appears once per same-day nutrition form. The applicable cutting item depends on
    the patient's PEG state, so the fine motor score and total are null until that state is known.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    scored_df = registry.scored_visits.drop("kings_visit")
    keys = pair_sort_keys(registry.functional)
    return store.write("scored_visits", scored_df, sort_by=PAIR_ORDER, sort_keys=keys)


def kings_stage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each scored visit's King's stage under the table-wide and per-visit rules."""
    scored_df = Registry(spark, snapshot_dir).scored_visits
    return scored_df.select(*PAIR_KEYS, *VISIT_KEYS, "kings_c", "kings_visit")


def mitos_stage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each assessment's lost functional domains and MiToS stage.

    ``mitos_strict`` counts communication as lost only if both speech and handwriting are lost.
    """
    return Registry(spark, snapshot_dir).functional.select(
        "row_no",
        *VISIT_KEYS,
        *(is_lost.alias(domain) for domain, is_lost in scores.mitos_domains().items()),
        scores.mitos_stage().alias("mitos"),
        scores.mitos_stage(strict=True).alias("mitos_strict"),
    )


def daily_scores(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the last scored visit per patient-day within the period, for progression studies."""
    return Registry(spark, snapshot_dir, period).daily_scores


def first_assessments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each patient's baseline: all assessments on their first assessment date, with MiToS.

    Undated assessments are used only if the patient has no dated ones.
    """
    assessments = Registry(spark, snapshot_dir).functional
    baseline_df = earliest_rows(assessments, ["pid"], "fecha_visita")
    stage = scores.mitos_stage().alias("mitos")
    return baseline_df.select("row_no", *VISIT_KEYS, *scores.ITEMS, stage)


def earliest_assessments(
    spark: SparkSession, snapshot_dir: str, *, n: int = 3
) -> DataFrame:
    """Return each patient's ``n`` earliest assessments, ranked by date, with MiToS stage.

    Same-day assessments share a rank and ties are kept, so a patient can have more than ``n`` rows.
    Null dates rank last.
    """
    assessments = Registry(spark, snapshot_dir).functional
    mitos_df = assessments.select(
        "row_no", *VISIT_KEYS, scores.mitos_stage().alias("mitos")
    )
    return earliest_rows(mitos_df, ["pid"], "fecha_visita", n, "visit_rank")


def bmi_backfill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Impute missing BMI values on nutrition visits using the patient's last known height.

    Height is seldom measured twice, so many forms have a weight but no BMI. A positive, manually
    entered BMI is kept. Otherwise BMI is computed from the form's own height if valid, or else from
    the last valid height, in which case ``imc_source`` is ``carried_height`` instead of ``form``.
    """
    height = F.when(F.col("estatura").between(*PLAUSIBLE_HEIGHT_CM), F.col("estatura"))
    # Curation derives BMI from any height, even one in metres, so discard those derived values.
    is_derived = F.equal_null(
        "imc", scores.body_mass_index(F.col("peso"), F.col("estatura"))
    )
    visits = (
        Registry(spark, snapshot_dir)
        .nutrition.where(F.isnotnull("pid"))
        .select(
            "row_no",
            *VISIT_KEYS,
            "peso",
            height.alias("estatura"),
            F.when(~is_derived & (F.col("imc") > 0), F.col("imc")).alias("imc"),
            F.when(height.isNull(), "carried_height")
            .otherwise("form")
            .alias("imc_source"),
        )
    )
    filled_df = forward_fill(
        visits, ["estatura"], key="pid", date_column="fecha_visita", row_number="row_no"
    )
    weight = F.when(F.col("peso") > 0, F.col("peso"))
    computed_bmi = scores.body_mass_index(weight, F.col("estatura"))
    source = F.when(F.isnotnull("imc"), "form").when(
        computed_bmi.isNotNull(), F.col("imc_source")
    )
    return filled_df.withColumns(
        {"imc": F.coalesce("imc", computed_bmi), "imc_source": source}
    )


def assessments_with_measurements(
    spark: SparkSession, snapshot_dir: str, *, within_days: int = 90
) -> DataFrame:
    """Join each assessment to the patient's respiratory test and weight nearest in date.

    Gaps are in days and are negative when the measurement precedes the assessment.
    """
    registry = Registry(spark, snapshot_dir)
    keys = ("row_no", *VISIT_KEYS)
    measurements = {
        "respiratory": registry.respiratory.select(*keys, "pcf", "portador_vmni"),
        "nutrition": registry.nutrition.select(*keys, "peso").where(
            F.isnotnull("peso")
        ),
    }
    joined_df = attach_nearest(
        registry.functional.select(*keys),
        measurements,
        key="pid",
        date_column="fecha_visita",
        row_number="row_no",
        within_days=within_days,
    )
    columns = list(keys)
    for form_type, forms in measurements.items():
        columns += [
            F.col(f"{form_type}.row_no").alias(f"{form_type}_row_no"),
            F.datediff(f"{form_type}.fecha_visita", "fecha_visita").alias(
                f"{form_type}_gap_days"
            ),
            *(f"{form_type}.{name}" for name in forms.drop(*keys).columns),
        ]
    return joined_df.select(*columns)
