"""Per-assessment clinical scores and stages for the revised ALS functional rating scale (ALSFRS-R).

The expressions use the curated item columns, which range from 0 (lost) to 4 (normal), and the
feeding-tube (PEG) flags. Nulls follow SQL three-valued logic: nothing is imputed or prorated.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.parsing import finite_or_null
from cohortline.functions.text import any_of

ITEMS = (
    "lenguaje",
    "salivacion",
    "deglucion",
    "escritura",
    "cortar_sin_peg",
    "cortar_con_peg",
    "vestido",
    "cama",
    "caminar",
    "subir_escaleras",
    "disnea",
    "ortopnea",
    "insuf_resp",
)
CUTTING_ITEMS = ("cortar_sin_peg", "cortar_con_peg")
SUBSCORES = ("alsfrs_bulbar", "alsfrs_fmotor", "alsfrs_gmotor", "alsfrs_resp")
SCORES = (*SUBSCORES, "alsfrs_total")
NORMAL = 4
MAX_TOTAL = 48

# Items that determine whether each body region is affected in King's staging.
KINGS_REGIONS = {
    "bulbar": ("lenguaje", "salivacion", "deglucion"),
    "upper": ("escritura", "cortar_sin_peg"),
    "lower": ("caminar",),
}
KINGS_STAGES = ("0", "1", "2", "3", "4A", "4B")


def _try_sum(*terms: Column | str) -> Column:
    """Sum integer columns, returning null if any term is null or the sum overflows 32 bits."""
    first, *rest = (F.col(term) if isinstance(term, str) else term for term in terms)
    return reduce(add, rest, first.cast("bigint")).try_cast("int")


def _count_true(*conditions: Column) -> Column:
    return reduce(add, (condition.cast("int") for condition in conditions))


def cutting_item() -> Column:
    """Select the applicable food-cutting item, based on whether the patient has a feeding tube."""
    has_peg = F.col("portador_peg")
    return F.when(has_peg, F.col("cortar_con_peg")).when(
        ~has_peg, F.col("cortar_sin_peg")
    )


def alsfrs_subscores() -> dict[str, Column]:
    """Return the bulbar, fine motor, gross motor and respiratory subscores, keyed by column name."""
    return {
        "alsfrs_bulbar": _try_sum("lenguaje", "salivacion", "deglucion"),
        "alsfrs_fmotor": _try_sum("escritura", cutting_item(), "vestido"),
        "alsfrs_gmotor": _try_sum("cama", "caminar", "subir_escaleras"),
        "alsfrs_resp": _try_sum("disnea", "ortopnea", "insuf_resp"),
    }


def alsfrs_total() -> Column:
    """Return the sum of the four subscore columns."""
    return _try_sum(*SUBSCORES)


def region_affected(region: str) -> Column:
    """Return whether any of the region's items is below normal."""
    return any_of(F.col(item) < NORMAL for item in KINGS_REGIONS[region])


def kings_stage(**region_overrides: bool | None) -> Column:
    """Compute King's stage.

    The stage is 4B for respiratory failure, 4A if a feeding tube is indicated, and otherwise the
    number of affected regions. ``region_overrides`` replaces the item-derived status of a region.
    """
    affected_flags = (
        (
            F.lit(region_overrides[region])
            if region in region_overrides
            else region_affected(region)
        )
        for region in KINGS_REGIONS
    )
    return (
        F.when((F.col("disnea") == 0) | (F.col("insuf_resp") < NORMAL), "4B")
        .when(F.col("indicacion_peg"), "4A")
        .otherwise(_count_true(*affected_flags).cast("string"))
    )


def mitos_domains(*, strict: bool = False) -> dict[str, Column]:
    """Return a loss-of-function flag for each of the four MiToS domains, keyed by column name.

    Communication is lost if either speech or handwriting is lost; ``strict`` requires both.
    """
    speech_lost = F.col("lenguaje") <= 1
    writing_lost = F.col("escritura") <= 1
    return {
        "lost_movement": (F.col("caminar") <= 1) | (F.col("vestido") <= 1),
        "lost_swallowing": F.col("deglucion") <= 1,
        "lost_communication": (
            speech_lost & writing_lost if strict else speech_lost | writing_lost
        ),
        "lost_breathing": (F.col("disnea") <= 1) | (F.col("insuf_resp") <= 2),
    }


def mitos_stage(*, strict: bool = False) -> Column:
    """Compute the Milano-Torino (MiToS) stage, which is the number of lost domains."""
    return _count_true(*mitos_domains(strict=strict).values())


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Compute BMI rounded to two decimals, returning null if the height is zero."""
    height_m = height_cm / 100
    return F.bround(finite_or_null(F.try_divide(weight_kg, height_m * height_m)), 2)
