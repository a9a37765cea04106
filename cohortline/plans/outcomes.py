"""Patient outcome jobs: follow-up, milestones and survival analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.scores import ITEMS
from cohortline.operators.rows import date_literal, explode_variants, union_by_name
from cohortline.operators.survival import joint_log_rank, kaplan_meier, log_rank
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.timeline import PEG_FLAGS
from cohortline.sources.storage import materialise

# Maps each care milestone to the boolean column that records it.
CARE_MILESTONES = {
    "peg_indicated": "indicacion_peg",
    "peg_fitted": "portador_peg",
    "vmni_indicated": "indicacion_vmni",
    "vmni_fitted": "portador_vmni",
}
SURVIVAL_TRAITS = ("sexo", "patron_debilidad_inicial", "estudio_gen_c9", "riluzol")


def patient_summary(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build one analysis row per registered patient: baseline traits, visit span and outcome."""
    return Registry(spark, snapshot_dir, period).patient_summary


def time_to_milestones(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each diagnosed patient's days from diagnosis to feeding tube, ventilation and death.

    A milestone that was not reached is censored at the end of the patient's follow-up.
    """
    registry = Registry(spark, snapshot_dir, period).with_stored_answers(
        *CARE_MILESTONES.values()
    )
    flags_df = union_by_name(
        [
            registry.nutrition.select(*VISIT_KEYS, *PEG_FLAGS),
            registry.respiratory.select(
                *VISIT_KEYS, "indicacion_vmni", "portador_vmni"
            ),
        ]
    )
    milestone_dates = flags_df.groupBy("pid").agg(
        *(
            F.min(F.when(F.col(flag), period.plausible("fecha_visita"))).alias(
                milestone
            )
            for milestone, flag in CARE_MILESTONES.items()
        )
    )
    milestones = {name: {"reached_on": F.col(name)} for name in CARE_MILESTONES}
    milestones["death"] = {"reached_on": F.when(F.col("died"), F.col("end_date"))}
    event_date = F.coalesce("reached_on", "end_date")
    return (
        registry.diagnosed_patients.join(milestone_dates, "pid", "left")
        .select(
            "pid",
            "fecha_diagnostico",
            "end_date",
            explode_variants("milestone", milestones),
        )
        .select(
            "pid",
            "milestone",
            F.isnotnull("reached_on").alias("reached"),
            event_date.alias("event_date"),
            F.datediff(event_date, "fecha_diagnostico").alias("days_from_diagnosis"),
        )
    )


def lost_to_follow_up(
    spark: SparkSession,
    snapshot_dir: str,
    *,
    period: Period = DEFAULT_PERIOD,
    after_days: int = 180,
) -> DataFrame:
    """List patients with no recorded death whose last visit was over ``after_days`` days ago.

    Days are counted up to the snapshot date. Includes each patient's latest ALSFRS total.
    """
    registry = Registry(spark, snapshot_dir, period).with_stored_answers(
        *ITEMS, *PEG_FLAGS
    )
    latest_scores = registry.daily_totals.groupBy("pid").agg(
        F.max_by("alsfrs_total", "fecha_visita").alias("last_total"),
        F.max("fecha_visita").alias("last_scored"),
    )
    days_since_visit = F.datediff(date_literal(period.snapshot), "last_visit")
    no_recorded_death = ~F.col("died") & ~F.col("exitus").eqNullSafe(True)
    return (
        registry.patient_summary.where(
            no_recorded_death & (days_since_visit > after_days)
        )
        .select("pid", "last_visit", days_since_visit.alias("days_unseen"))
        .join(latest_scores, "pid", "left")
    )


def survival_by_onset(summary_df: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves for patients with known follow-up, overall and by onset."""
    strata = F.array(
        F.lit("all"), F.coalesce("patron_debilidad_inicial", F.lit("unknown"))
    )
    subjects = summary_df.where(F.isnotnull("follow_up_days")).withColumn(
        "onset", F.explode(strata)
    )
    return kaplan_meier(subjects, "onset", "follow_up_days", "died")


def survival_curves(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate survival after diagnosis by Kaplan-Meier, overall and by region of onset."""
    return survival_by_onset(Registry(spark, snapshot_dir, period).patient_summary)


def log_rank_tests(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Test whether survival differs between the levels of each baseline trait.

    Returns one row per level, with a one-vs-rest ``chi_square``. The trait's joint test, with its
    degrees of freedom and p-value, is repeated on each of its rows. Patients with a null trait are
    omitted from that trait's tests, and a trait with only one level has no test statistics.
    """
    patients = Registry(spark, snapshot_dir, period).followed_patients
    traits = {name: {"level": F.col(name).cast("string")} for name in SURVIVAL_TRAITS}
    subjects = patients.select(
        "follow_up_days", "died", explode_variants("trait", traits)
    )
    log_rank_args = (
        materialise(subjects.dropna(subset="level")),
        "trait",
        "level",
        "follow_up_days",
        "died",
    )
    return log_rank(*log_rank_args).join(joint_log_rank(*log_rank_args), "trait")
