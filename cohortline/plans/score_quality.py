"""Data quality audits that reconcile computed scores and stages with the values raters recorded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.parsing import read_integer
from cohortline.functions.scores import (
    ITEMS,
    KINGS_STAGES,
    NORMAL,
    cutting_item,
    kings_stage,
)
from cohortline.operators.rows import explode_variants
from cohortline.registry import Registry, curation
from cohortline.registry.forms import FUNCTIONAL
from cohortline.registry.scoring import with_scores
from cohortline.registry.timeline import assessments_by_peg_state
from cohortline.sources.storage import materialise
from cohortline.sources.tables import Store

# Maps each manually entered score column to the computed column it should match.
RECORDED_SCORE_COLUMNS = {
    "total": "alsfrs_total",
    "total_bulbar": "alsfrs_bulbar",
    "mitos": "mitos",
}


def stored_score_audit(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare manually entered totals and MiToS stages with the computed values.

    Mismatches are written with both values. Returns row counts and the mean and maximum absolute
    difference per measure and outcome.
    """
    registry = Registry(spark, snapshot_dir)
    assessments = (
        curation.functional(registry.raw(FUNCTIONAL.table), keep_tallies=True)
        .withColumns(
            {
                f"stored_{name}": read_integer(F.col(name))
                for name in RECORDED_SCORE_COLUMNS
            }
        )
        .drop(*RECORDED_SCORE_COLUMNS)
    )
    score_pairs = {
        name: {"stored": F.col(f"stored_{name}"), "computed": F.col(computed)}
        for name, computed in RECORDED_SCORE_COLUMNS.items()
    }
    keys = ("functional_row_no", *curation.VISIT_KEYS, "n_pairs")
    scored = with_scores(assessments_by_peg_state(assessments, registry.nutrition))
    score_columns = [
        *(f"stored_{name}" for name in RECORDED_SCORE_COLUMNS),
        *RECORDED_SCORE_COLUMNS.values(),
    ]
    comparisons = materialise(scored.select(*keys, *score_columns)).select(
        *keys, explode_variants("measure", score_pairs)
    )

    diff = F.col("stored").cast("bigint") - F.col("computed")
    Store(spark, output_dir).write("score_disagreements", comparisons.where(diff != 0))
    outcome = (
        F.when(diff == 0, "equal")
        .when(diff > 0, "stored_higher")
        .when(diff < 0, "stored_lower")
        .when(F.isnotnull("stored"), "only_stored")
        .when(F.isnotnull("computed"), "only_computed")
        .otherwise("neither")
    )
    return comparisons.groupBy("measure", outcome.alias("outcome")).agg(
        F.sum("n_pairs").alias("n_rows"),
        (F.sum(F.abs(diff).cast("double") * F.col("n_pairs")) / F.sum("n_pairs")).alias(
            "mean_gap"
        ),
        F.max(F.abs(diff)).alias("max_gap"),
    )


def kings_agreement(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cross-tabulate recorded and computed King's stages per rule, with agreement and Cohen's kappa."""
    registry = Registry(spark, snapshot_dir)
    table_wide_stage = kings_stage(**registry.table_wide_regions)
    confusion_matrix = (
        registry.counted_scores.where(F.col("kings_r").isin(*KINGS_STAGES))
        .withColumn("kings_c", table_wide_stage)
        .unpivot(
            ["kings_r", "n_pairs"],
            ["kings_c", "kings_visit"],
            "stage_rule",
            "computed_stage",
        )
        .where(F.isnotnull("computed_stage"))
        .groupBy(
            "stage_rule", F.col("kings_r").alias("recorded_stage"), "computed_stage"
        )
        .agg(F.sum("n_pairs").alias("n_rows"))
    )
    # After aggregation, each window partition has at most 36 rows.
    rule_window = Window.partitionBy("stage_rule")
    recorded = F.col("recorded_stage")
    computed = F.col("computed_stage")

    def proportion(condition: Column) -> Column:
        matching_count = F.when(condition, F.col("n_rows")).otherwise(0)
        return F.sum(matching_count).over(rule_window) / F.sum("n_rows").over(
            rule_window
        )

    observed_agreement = proportion(recorded == computed)
    chance_agreement = sum(
        proportion(recorded == s) * proportion(computed == s) for s in KINGS_STAGES
    )
    kappa = F.try_divide(
        F.col("agreement") - F.col("by_chance"), 1 - F.col("by_chance")
    )
    return (
        confusion_matrix.withColumns(
            {"agreement": observed_agreement, "by_chance": chance_agreement}
        )
        .withColumn("kappa", kappa)
        .drop("by_chance")
    )


def score_completeness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count assessments by year and scoring status, including how many have out-of-range items.

    The status is either ``scored`` or the reason the ALSFRS-R total is missing.
    """
    n_null_items = sum(F.isnull(item).cast("int") for item in ITEMS)
    status = (
        F.when(F.isnotnull("alsfrs_total"), "scored")
        .when(F.isnull("portador_peg"), "peg_unknown")
        .when(cutting_item().isNull() & (n_null_items == 1), "other_cutting_item")
        .otherwise("missing_item")
    )
    is_out_of_range = (F.least(*ITEMS) < 0) | (F.greatest(*ITEMS) > NORMAL)
    return (
        Registry(spark, snapshot_dir)
        .counted_scores.groupBy(
            F.year("fecha_visita").alias("visit_year"), status.alias("status")
        )
        .agg(
            F.sum("n_pairs").alias("n_rows"),
            F.count_distinct("pid").alias("n_patients"),
            F.sum(F.when(is_out_of_range, F.col("n_pairs")).otherwise(0)).alias(
                "n_out_of_range"
            ),
        )
    )
