"""Jobs that compute registry population statistics and clinic workload metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.joins import null_safe_join
from cohortline.operators.rows import (
    date_literal,
    explode_variants,
    union_by_name,
    union_with_label,
)
from cohortline.registry import DEFAULT_PERIOD, Period, Registry
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.summary import latest_patient_records
from cohortline.sources.tables import Store

GENES = ("c9", "sod1", "atxn2", "kennedy")
PERCENTILES = (5, 25, 50, 75, 95)
# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 1_000
QUARTER_DAYS = 90
# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
SKETCH_LOG_BUCKETS = 14


def _month_number(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column) - 1


def _month_start(month_number: Column) -> Column:
    return F.make_date(
        F.floor(month_number / 12).cast("int"), month_number % 12 + 1, F.lit(1)
    )


def monthly_caseload(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count new diagnoses, deaths, patients under care and patient-days for each month of the period.

    Patients are pre-aggregated by first and last follow-up month before each range is exploded
    into months, so the exploded row count does not grow with the number of patients.
    """
    follow_up_ranges = (
        Registry(spark, snapshot_dir, period)
        .followed_patients.groupBy(
            _month_number("fecha_diagnostico").alias("first"),
            _month_number("end_date").alias("last"),
        )
        .agg(
            F.count("*").alias("patients"),
            F.count_if("died").alias("deaths"),
            F.sum(F.day("fecha_diagnostico") - 1).alias("days_before"),
            F.sum(F.datediff(F.last_day("end_date"), "end_date")).alias("days_after"),
        )
    )

    def sum_in_month(month_column: str, value_column: str) -> Column:
        return F.sum(
            F.when(
                F.col("month") == F.col(month_column), F.col(value_column)
            ).otherwise(0)
        )

    monthly_counts = (
        follow_up_ranges.withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy("month")
        .agg(
            sum_in_month("first", "patients").alias("n_diagnosed"),
            sum_in_month("last", "deaths").alias("n_deaths"),
            F.sum("patients").alias("n_under_care"),
            (
                sum_in_month("first", "days_before")
                + sum_in_month("last", "days_after")
            ).alias("days_out"),
        )
    )
    first_month, last_month = (
        day.year * 12 + day.month - 1 for day in (period.opening, period.snapshot)
    )
    calendar = spark.range(first_month, last_month + 1, numPartitions=1).selectExpr(
        "int(id) AS month"
    )
    month_start = _month_start(F.col("month"))
    max_patient_days = F.col("n_under_care") * F.day(F.last_day(month_start))
    return (
        calendar.join(monthly_counts, "month", "left")
        .fillna(0)
        .select(
            month_start.alias("month_start"),
            "n_diagnosed",
            "n_deaths",
            "n_under_care",
            (max_patient_days - F.col("days_out")).alias("patient_days"),
        )
    )


def baseline_characteristics(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Summarise diagnosed patients by diagnosis year, sex and onset region, with all subtotals.

    The median is exact. Patients are pre-aggregated by age, which is a whole number of days up to
    110 years, so even the cube's grand total aggregates a bounded number of rows.
    """
    dimensions = {
        "diagnosis_year": F.year("fecha_diagnostico").cast("string"),
        "sexo": F.coalesce("sexo", F.lit("unknown")),
        "onset": F.coalesce("patron_debilidad_inicial", F.lit("unknown")),
    }
    patient_count = F.col("patients")
    age = F.col("age_years")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * patient_count) / F.sum(
            F.when(value.isNotNull(), patient_count)
        )

    return (
        Registry(spark, snapshot_dir, period)
        .diagnosed_patients.withColumns(dimensions)
        .groupBy(*dimensions, age, "riluzol")
        .agg(F.count("*").alias("patients"), F.count_if("died").alias("deaths"))
        .cube(*dimensions)
        .agg(
            F.sum(patient_count).alias("n_patients"),
            F.sum("deaths").alias("n_died"),
            weighted_mean(age).alias("mean_age"),
            F.percentile(age, 0.5, patient_count).alias("median_age"),
            weighted_mean(F.col("riluzol").cast("int")).alias("riluzol_share"),
        )
        .fillna("all", subset=list(dimensions))
    )


def genetic_testing_yield(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count tested patients and altered results per gene and family history (familial or sporadic)."""
    gene_columns = {gene: f"estudio_gen_{gene}" for gene in GENES}
    is_familial = F.col("historia_familiar_motoneurona")
    family_history = (
        F.when(is_familial, "familial")
        .when(~is_familial, "sporadic")
        .otherwise("unknown")
    )
    clinical = Registry(spark, snapshot_dir).clinical
    return (
        latest_patient_records(
            clinical, "historia_familiar_motoneurona", *gene_columns.values()
        )
        .select(
            family_history.alias("family_history"),
            explode_variants(
                "gene",
                {gene: {"result": F.col(name)} for gene, name in gene_columns.items()},
            ),
        )
        .groupBy("gene", "family_history")
        .agg(
            F.count("*").alias("n_patients"),
            F.count("result").alias("n_tested"),
            F.count_if(F.col("result") == "Alterado").alias("n_altered"),
        )
        .withColumn("altered_share", F.try_divide("n_altered", "n_tested"))
    )


def estimate_distinct_patients(monthly_sketches: DataFrame, *keys: str) -> DataFrame:
    """Estimate distinct patients per ``keys`` by merging any subset of the monthly HLL sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return monthly_sketches.groupBy(*keys).agg(estimate.alias("patients"))


def approx_patients_seen(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct patient counts by visit type.

    Writes one mergeable HLL sketch per visit type and month, so ``estimate_distinct_patients`` can
    estimate any other range of months without rescanning the forms.
    """
    visits = Registry(spark, snapshot_dir, period).visit_forms
    monthly_sketches = Store(spark, output_dir).write(
        "monthly_patient_sketches",
        union_with_label(
            "form_table", {name: df.select(*VISIT_KEYS) for name, df in visits.items()}
        )
        .where(F.isnotnull("pid") & period.covers("fecha_visita"))
        .groupBy("form_table", F.trunc("fecha_visita", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_forms"),
            # Hash the pid first: HLL sketches ignore empty strings, which are valid pids.
            F.hll_sketch_agg(F.xxhash64("pid"), SKETCH_LOG_BUCKETS).alias("sketch"),
        ),
    )
    is_current_month = F.col("months_later") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        monthly_sketches.withColumn(
            "form_table", F.explode(F.array("form_table", F.lit("any")))
        )
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(
            "form_table",
            F.add_months("month_start", "months_later").alias("month_start"),
        )
        .agg(
            F.sum(F.when(is_current_month, F.col("n_forms"))).alias("n_forms"),
            estimate_distinct(F.when(is_current_month, F.col("sketch"))).alias(
                "patients_month"
            ),
            estimate_distinct(F.col("sketch")).alias("patients_12_months"),
        )
        .where(F.isnotnull("n_forms"))
    )


def approx_score_percentiles(
    spark: SparkSession, snapshot_dir: str, *, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute approximate percentiles of total score, weight and BMI by quarter since diagnosis."""
    registry = Registry(spark, snapshot_dir, period)
    keys = list(VISIT_KEYS)
    measurements = union_by_name(
        [
            registry.daily_scores.unpivot(keys, "alsfrs_total", "measure", "value"),
            registry.nutrition.unpivot(keys, ["peso", "imc"], "measure", "value"),
        ]
    )
    diagnoses = registry.diagnosed_patients.select("pid", "fecha_diagnostico")
    date_bounds = F.col("fecha_diagnostico"), date_literal(period.snapshot)
    quarter_no = F.floor(
        F.datediff("fecha_visita", "fecha_diagnostico") / QUARTER_DAYS
    ).cast("int")
    quantiles = [pct / 100 for pct in PERCENTILES]
    estimates = F.percentile_approx("value", quantiles, PERCENTILE_ACCURACY)
    estimates_by_pct = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        null_safe_join(
            measurements.where(F.isnotnull("value")), diagnoses, ["pid"], "inner"
        )
        .where(F.col("fecha_visita").between(*date_bounds))
        .groupBy("measure", quarter_no.alias("quarter_no"))
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", F.explode(estimates_by_pct).alias("pct", "estimate"))
        .select("measure", "quarter_no", "pct", "n_values", "estimate")
    )
