"""Non-null model features derived from the patient summary and the daily scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE_AGE_YEARS = 65


def equality_indicator(col_name: str, value: object) -> Column:
    """Return 1 if the column equals ``value`` and 0 otherwise, using null-safe equality."""
    return F.col(col_name).eqNullSafe(value).cast("double")


def clamp(value: Column, upper_bound: int) -> Column:
    """Clamp a value to [0, ``upper_bound``] so that a mistyped score cannot dominate a fit."""
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(float(upper_bound)))


def decades_above_reference_age() -> Column:
    """Return the age at diagnosis in decades above the reference age, or 0 if it is unknown."""
    return F.coalesce((F.col("age_years") - REFERENCE_AGE_YEARS) / 10, F.lit(0.0))


def baseline_flags() -> dict[str, Column]:
    """Return the binary features at diagnosis that are known predictors of survival."""
    return {
        "male": equality_indicator("sexo", "Male"),
        "bulbar_onset": equality_indicator("patron_debilidad_inicial", "Bulbar"),
        "c9_altered": equality_indicator("estudio_gen_c9", "Alterado"),
        "riluzol": equality_indicator("riluzol", True),
    }
