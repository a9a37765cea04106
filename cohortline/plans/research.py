"""Pseudonymised registry exports for research use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.joins import null_safe_join
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.sources.storage import materialised
from cohortline.sources.tables import Store

# Attributes that someone who knows a patient could use to re-identify them.
QUASI_IDENTIFIERS = ("sexo", "age_band", "onset")
AGE_BAND_YEARS = 10


def export_research_extract(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    salt: str = "study-1",
    min_group_size: int = 5,
) -> DataFrame:
    """Export pseudonymised score histories and outcomes for diagnosed patients.

    The pseudonym is the salted SHA-256 hash of the patient key. Anyone with the salt can match keys
    to pseudonyms, so use a separate secret salt for each real study. Dates become day offsets from
    diagnosis. Sex, age band and onset are set to null when fewer than ``min_group_size`` subjects
    share all three. Files are sorted by pseudonym so that row order leaks no information, and no
    other output is published.
    """
    registry = Registry(spark, snapshot_dir, period)
    age_band = F.floor(F.col("age_years") / AGE_BAND_YEARS) * AGE_BAND_YEARS
    diagnosed = registry.diagnosed_patients.select(
        "pid",
        "fecha_diagnostico",
        "sexo",
        age_band.cast("int").alias("age_band"),
        F.col("patron_debilidad_inicial").alias("onset"),
        "died",
        "follow_up_days",
    )
    with materialised(diagnosed) as subjects:
        # Each quasi-identifier has a small, fixed set of values, so the groups are safe to broadcast.
        is_rare = (F.count("*") < min_group_size).alias("masked")
        groups = F.broadcast(subjects.groupBy(*QUASI_IDENTIFIERS).agg(is_rare))
        scores = null_safe_join(subjects, groups, QUASI_IDENTIFIERS).join(
            registry.daily_scores, "pid", "left"
        )
        pseudonym = F.sha2(F.concat(F.lit(f"{salt}:"), "pid"), 256).alias("subject_id")
        extract = scores.select(
            pseudonym,
            F.datediff("fecha_visita", "fecha_diagnostico").alias("day_no"),
            *(
                F.when(~F.col("masked"), F.col(name)).alias(name)
                for name in QUASI_IDENTIFIERS
            ),
            "masked",
            "died",
            "follow_up_days",
            "alsfrs_total",
            "kings_visit",
            "mitos",
        )
        sort_options = {
            "sort_by": ("subject_id", "day_no"),
            "sort_keys": subjects.select(pseudonym),
        }
        store = Store(spark, output_dir)
        return store.write(
            "research_extract", extract, file_format="csv", **sort_options
        )
