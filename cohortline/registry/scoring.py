"""Compute scores and stages for assessment tables.

King's stage has two variants. ``kings_visit`` rates every region from the visit's own items,
as a clinician would. ``kings_c`` is the registry's legacy column, in which the bulbar and
upper-limb regions are rated once over all visits of all patients. It is kept for compatibility with
earlier exports: in any sizeable registry it is never below 2, so analyses use ``kings_visit``.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.scores import (
    SCORES,
    alsfrs_subscores,
    alsfrs_total,
    kings_stage,
    mitos_stage,
    region_affected,
)
from cohortline.operators.columns import move_columns
from cohortline.operators.joins import anti_join
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.period import Period
from cohortline.registry.timeline import (
    assessments_with_peg_state,
    patient_history_window,
    last_assessment_per_day,
    visit_days,
)

TABLE_WIDE_REGIONS = ("bulbar", "upper")


@cache
def _score_layers() -> tuple[dict[str, Column], ...]:
    stages = {
        "alsfrs_total": alsfrs_total(),
        "kings_visit": kings_stage(),
        "mitos": mitos_stage(),
    }
    return alsfrs_subscores(), stages


def with_scores(assessments: DataFrame) -> DataFrame:
    """Add the four ALSFRS-R subscores, their total, the per-visit King's stage and MiToS."""
    subscores, stages = _score_layers()
    return assessments.withColumns(subscores).withColumns(stages)


def table_wide_regions(
    functional: DataFrame, *other_visits: DataFrame
) -> dict[str, bool | None]:
    """Determine whether the bulbar and upper regions are affected, across all patient visit days.

    A region is affected if any assessment shows it as affected. Otherwise it is unknown if it is
    null in any assessment or any visit day has no assessment. A single assessment with both regions
    affected short-circuits the scan, which normally ends in the first block of data.
    """
    bulbar, upper = map(region_affected, TABLE_WIDE_REGIONS)
    if not functional.where(bulbar & upper).isEmpty():
        return dict.fromkeys(TABLE_WIDE_REGIONS, True)
    distinct_rows = functional.select(bulbar, upper).distinct().collect()
    if not anti_join(visit_days(*other_visits), visit_days(functional)).isEmpty():
        distinct_rows.append((None, None))
    region_states = [
        {row[i] for row in distinct_rows} for i in range(len(TABLE_WIDE_REGIONS))
    ]
    return {
        region: True if True in states else None if None in states else False
        for region, states in zip(TABLE_WIDE_REGIONS, region_states, strict=True)
    }


def score_visits(
    functional: DataFrame,
    nutrition: DataFrame,
    regions: Mapping[str, bool | None],
    *,
    stored: bool = False,
) -> DataFrame:
    """Return every assessment-nutrition pair with its scores and both King's stage variants.

    ``stored`` is passed through to ``assessments_with_peg_state``.
    """
    scored_df = with_scores(
        assessments_with_peg_state(functional, nutrition, stored=stored)
    )
    with_kings_df = scored_df.withColumn("kings_c", kings_stage(**regions))
    return move_columns(with_kings_df, ["kings_r", "kings_c"], before="kings_visit")


def score_days(
    functional: DataFrame, nutrition: DataFrame, period: Period
) -> DataFrame:
    """Return one scored assessment per patient-day within the period, numbered by date.

    A patient has at most one row per day of the period, so per-patient windows are bounded in size.
    """
    is_valid = F.isnotnull("pid") & period.covers("fecha_visita")
    daily_df = last_assessment_per_day(functional, nutrition).where(is_valid)
    visit_no = F.row_number().over(patient_history_window())
    return with_scores(daily_df).select(
        *VISIT_KEYS,
        "functional_row_no",
        visit_no.alias("visit_no"),
        *SCORES,
        "kings_visit",
        "mitos",
    )
