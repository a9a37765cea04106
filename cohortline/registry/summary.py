"""Per-patient summary of baseline characteristics, visit date range and outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.registry.period import DAYS_PER_YEAR, Period

MAX_AGE_YEARS = 110


def latest_patient_records(forms: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each patient's latest form, ignoring null patient IDs."""
    latest_values = (F.max_by(name, "row_no").alias(name) for name in columns)
    return forms.where(F.isnotnull("pid")).groupBy("pid").agg(*latest_values)


def summarise_patients(
    patients: DataFrame, clinical: DataFrame, visit_spine: DataFrame, period: Period
) -> DataFrame:
    """Build one summary row per registered patient, ignoring event dates outside the period.

    Follow-up runs from diagnosis to death, or else to the last visit. Each input is aggregated to
    one row per patient first, so the joins cannot be skewed and need no additional shuffle.
    """
    demographics_df = latest_patient_records(
        patients, "sexo", "exitus", "fecha_nacimiento", "fecha_exitus"
    )
    baseline_columns = ("patron_debilidad_inicial", "estudio_gen_c9", "riluzol")
    baseline_df = latest_patient_records(
        clinical, "fecha_diagnostico", *baseline_columns
    )
    visit_stats_df = (
        visit_spine.select("pid", period.plausible("fecha_visita"))
        .groupBy("pid")
        .agg(
            F.min("fecha_visita").alias("first_visit"),
            F.max("fecha_visita").alias("last_visit"),
            F.count("fecha_visita").alias("n_visits"),
        )
    )
    age = F.datediff("fecha_diagnostico", "fecha_nacimiento") / DAYS_PER_YEAR
    end_date = F.coalesce("fecha_exitus", "last_visit")
    follow_up_days = F.datediff(end_date, "fecha_diagnostico")
    return (
        demographics_df.join(baseline_df, "pid", "left")
        .join(visit_stats_df, "pid", "left")
        .withColumns(
            {
                name: period.plausible(name)
                for name in ("fecha_diagnostico", "fecha_exitus")
            }
        )
        .select(
            "pid",
            "sexo",
            "exitus",
            "fecha_diagnostico",
            *baseline_columns,
            F.when(age.between(0, MAX_AGE_YEARS), age).alias("age_years"),
            "first_visit",
            "last_visit",
            F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
            F.isnotnull("fecha_exitus").alias("died"),
            end_date.alias("end_date"),
            F.when(follow_up_days >= 0, follow_up_days).alias("follow_up_days"),
        )
    )
