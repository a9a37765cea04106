"""Jobs that track each patient's functional scores, weight and support device use over time.

Forms are first deduplicated to one row per patient and valid visit date. This bounds each
per-patient window partition by the number of days in the period, regardless of the form count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.operators.rows import explode_variants, union_with_label
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.period import DAYS_PER_MONTH
from cohortline.registry.timeline import patient_history_window

SLOPE_SCORES = ("total", "bulbar", "fmotor", "gmotor", "resp")
MIN_SLOPE_DAYS = 3
NEGLIGIBLE_SLOPE = 1e-9
GRID_DAYS = 30
LOOKBACK_DAYS = 180


def fit_slopes(daily_totals: DataFrame) -> DataFrame:
    """Fit least-squares slopes, in points per month, for patients with at least three scored days."""
    first_date = F.first("fecha_visita").over(patient_history_window())
    with_elapsed_days = daily_totals.withColumn(
        "days", F.datediff("fecha_visita", first_date)
    )

    def monthly_slope(score: str) -> Column:
        slope = F.regr_slope(f"alsfrs_{score}", "days") * DAYS_PER_MONTH
        return F.when(F.abs(slope) < NEGLIGIBLE_SLOPE, 0.0).otherwise(slope)

    return (
        with_elapsed_days.groupBy("pid")
        .agg(
            F.count("*").alias("n_days"),
            F.max("days").alias("span_days"),
            *(monthly_slope(score).alias(f"slope_{score}") for score in SLOPE_SCORES),
        )
        .where(F.col("n_days") >= MIN_SLOPE_DAYS)
    )


def progression_slopes(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Fit each patient's monthly rate of change of the ALSFRS-R total and its four subscores."""
    return fit_slopes(Registry(spark, snapshot_dir, period).daily_totals)


def score_changes(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each total's change from the previous total and its drop from the prior 180-day maximum."""
    window = Window.partitionBy("pid").orderBy(F.unix_date("fecha_visita"))
    rolling_max = F.max("alsfrs_total").over(window.rangeBetween(-LOOKBACK_DAYS, -1))
    previous_date, previous_total = (
        F.lag(c).over(window) for c in ("fecha_visita", "alsfrs_total")
    )
    return (
        Registry(spark, snapshot_dir, period)
        .daily_totals.select(
            *VISIT_KEYS,
            "alsfrs_total",
            F.datediff("fecha_visita", previous_date).alias("days_since_previous"),
            F.try_subtract("alsfrs_total", previous_total).alias(
                "change_since_previous"
            ),
            rolling_max.alias("best_180"),
        )
        .withColumn("drop_180", F.try_subtract("best_180", "alsfrs_total"))
    )


def monthly_score_grid(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Linearly interpolate each patient's ALSFRS-R totals onto a 30-day grid from their first score.

    Each scored day is exploded into the grid points up to the next scored day, which avoids a join.
    """
    first_date = F.first("fecha_visita").over(patient_history_window())
    segments = Registry(spark, snapshot_dir, period).daily_totals.select(
        "pid",
        first_date.alias("first_day"),
        F.datediff("fecha_visita", first_date).alias("start"),
        F.datediff(
            F.lead("fecha_visita").over(patient_history_window()), "fecha_visita"
        ).alias("length"),
        F.col("alsfrs_total").cast("double").alias("from_total"),
        F.lead("alsfrs_total").over(patient_history_window()).alias("to_total"),
    )
    start = F.col("start")
    length = F.col("length")
    from_total = F.col("from_total")
    first_month = F.ceil(start / GRID_DAYS).cast("int")
    last_month = F.floor((start + F.coalesce(length - 1, F.lit(0))) / GRID_DAYS).cast(
        "int"
    )
    offset = F.col("month_no") * GRID_DAYS - start
    interpolated = from_total + (F.col("to_total") - from_total) * offset / length
    return (
        segments.where(first_month <= last_month)
        .withColumn("month_no", F.explode(F.sequence(first_month, last_month)))
        .select(
            "pid",
            "month_no",
            F.date_add("first_day", F.col("month_no") * GRID_DAYS).alias("grid_date"),
            F.when(offset == 0, from_total)
            .otherwise(interpolated)
            .alias("alsfrs_total"),
            F.least(offset, length - offset).alias("days_to_nearest"),
        )
    )


def stage_transitions(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count King's and MiToS stage transitions between consecutive visits.

    Days with a null stage are skipped. Self-transitions and improvements are included.
    """
    staging_systems = {
        "kings": {"to_stage": F.col("kings_visit")},
        "mitos": {"to_stage": F.col("mitos").cast("string")},
    }
    previous_date = F.lag("fecha_visita").over(patient_history_window("staging"))
    from_stage_total = F.sum("n_transitions").over(
        Window.partitionBy("staging", "from_stage")
    )
    return (
        Registry(spark, snapshot_dir, period)
        .daily_scores.select(*VISIT_KEYS, explode_variants("staging", staging_systems))
        .where(F.isnotnull("to_stage"))
        .withColumns(
            {
                "from_stage": F.lag("to_stage").over(patient_history_window("staging")),
                "days": F.datediff("fecha_visita", previous_date),
            }
        )
        .where(F.isnotnull("from_stage"))
        .groupBy("staging", "from_stage", "to_stage")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("pid").alias("n_patients"),
            F.avg("days").alias("mean_days"),
        )
        .withColumn("share", F.col("n_transitions") / from_stage_total)
    )


def weight_loss_trajectory(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each patient's weight loss per visit date, relative to their premorbid weight.

    The baseline falls back to the first recorded weight when the premorbid weight is missing.
    """
    weight = F.col("peso")
    premorbid_weight = F.col("peso_premorbido")
    daily_weights = (
        Registry(spark, snapshot_dir, period)
        .nutrition.where(
            F.isnotnull("pid") & period.covers("fecha_visita") & (weight > 0)
        )
        .groupBy(*VISIT_KEYS)
        .agg(
            F.max_by(weight, "row_no").alias("peso"),
            F.max_by(F.when(premorbid_weight > 0, premorbid_weight), "row_no").alias(
                "premorbid"
            ),
        )
    )
    full_window = patient_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_between = F.datediff(
        "fecha_visita", F.lag("fecha_visita").over(patient_history_window())
    )
    kg_per_month = (weight - F.lag(weight).over(patient_history_window())) / (
        days_between / DAYS_PER_MONTH
    )
    baseline = F.coalesce("premorbid", "first_weight")
    baseline_source = F.when(F.isnull("premorbid"), "first_visit").otherwise(
        "premorbid"
    )
    return daily_weights.withColumns(
        {
            "premorbid": F.first("premorbid", ignorenulls=True).over(full_window),
            "first_weight": F.first(weight).over(full_window),
            "kg_per_month": kg_per_month,
        }
    ).select(
        *VISIT_KEYS,
        weight,
        baseline.alias("baseline_kg"),
        baseline_source.alias("baseline_source"),
        (100 * (baseline - weight) / baseline).alias("loss_pct"),
        "kg_per_month",
    )


def support_episodes(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Group visits into episodes of feeding-tube (peg) and ventilation (vmni) use.

    An episode is a run of consecutive visit dates with the device in use, regardless of the gaps
    between them. It ends on the next visit date that records the device as not in use.
    """
    registry = Registry(spark, snapshot_dir, period)
    usage_by_device = {
        device: forms.select(
            "row_no", *VISIT_KEYS, F.col(f"portador_{device}").alias("in_use")
        )
        for device, forms in (
            ("peg", registry.nutrition),
            ("vmni", registry.respiratory),
        )
    }
    in_use = F.col("in_use")
    visit_date = F.col("fecha_visita")
    is_episode_start = in_use & ~F.lag(in_use, default=False).over(
        patient_history_window("device")
    )
    return (
        union_with_label("device", usage_by_device)
        .where(F.isnotnull("pid") & in_use.isNotNull() & period.covers("fecha_visita"))
        .groupBy("device", *VISIT_KEYS)
        .agg(F.max_by(in_use, "row_no").alias("in_use"))
        .withColumn("starts", is_episode_start)
        .withColumn(
            "episode_no",
            F.count_if("starts").over(patient_history_window("device")).cast("int"),
        )
        .where(F.col("episode_no") > 0)
        .groupBy("pid", "device", "episode_no")
        .agg(
            F.min(visit_date).alias("start_date"),
            F.max(F.when(in_use, visit_date)).alias("last_seen"),
            F.min(F.when(~in_use, visit_date)).alias("end_date"),
            F.count_if(in_use).alias("n_days"),
        )
    )
