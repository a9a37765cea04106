"""Patient identity checks: key integrity, duplicate registrations and municipality spellings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.parsing import without_markers
from cohortline.operators.components import connected_components
from cohortline.operators.joins import null_safe_join
from cohortline.operators.rows import explode_variants, union_with_label
from cohortline.operators.spelling import fuzzy_join
from cohortline.registry import Registry
from cohortline.registry.forms import CLINICAL, PATIENTS, VISIT_FORMS
from cohortline.sources.storage import materialise

# Minimum ratio of a suggested correction's frequency to that of the original spelling.
ALIAS_FREQUENCY_RATIO = 5


def patient_key_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find patient IDs with missing or duplicate registrations or clinical forms, or no visits."""
    tables = Registry(spark, snapshot_dir).raw_forms
    form_table = F.col("form_table")
    count_conditions = {
        "n_registrations": form_table == PATIENTS.table,
        "n_clinical": form_table == CLINICAL.table,
        "n_visit_forms": form_table.isin([form.table for form in VISIT_FORMS]),
    }
    n_registrations, n_clinical, n_visit_forms = map(F.col, count_conditions)
    checks = {
        "unregistered": n_registrations == 0,
        "repeated_registration": n_registrations > 1,
        "no_clinical": n_clinical == 0,
        "repeated_clinical": n_clinical > 1,
        "no_visits": n_visit_forms == 0,
    }
    problems = F.array(*(F.when(cond, problem) for problem, cond in checks.items()))
    return (
        union_with_label(
            "form_table", {name: df.select("pid") for name, df in tables.items()}
        )
        .where(without_markers(F.col("pid")).isNotNull())
        .groupBy("pid")
        .agg(*(F.count_if(cond).alias(name) for name, cond in count_conditions.items()))
        .select("pid", F.explode(problems).alias("problem"), *count_conditions)
        .where(F.isnotnull("problem"))
    )


def link_duplicate_patients(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Map each patient ID to the lowest ID registered for the same person.

    IDs are grouped into connected components by shared hospital or health card numbers. IDs that
    share an identifier each get one edge to the lowest of them, rather than pairwise edges.
    """
    patients = Registry(spark, snapshot_dir).patients.where(F.isnotnull("pid"))
    identifiers = {
        "nhc": {"value": F.col("nhc").cast("string")},
        "cip": {"value": F.translate(F.trim("cip"), ascii_lowercase, ascii_uppercase)},
    }
    identifiers_df = patients.select(
        "pid", explode_variants("kind", identifiers)
    ).where(F.col("value") != "")
    shared_identifiers = (
        identifiers_df.groupBy("kind", "value")
        .agg(F.min("pid").alias("lowest"), F.count("*").alias("n_holders"))
        .where(F.col("n_holders") > 1)
    )
    edges = null_safe_join(
        identifiers_df, shared_identifiers, ["kind", "value"], "inner"
    ).select("pid", "lowest")
    components = connected_components(edges).toDF("pid", "person_pid")
    component_sizes = components.groupBy("person_pid").agg(
        (F.count("*") + 1).alias("n_pids")
    )
    linked_df = null_safe_join(components, component_sizes, ["person_pid"]).unionByName(
        component_sizes.withColumn("pid", F.col("person_pid"))
    )
    return (
        patients.select("pid")
        .distinct()
        .join(linked_df, "pid", "left")
        .select(
            "pid",
            F.coalesce("person_pid", "pid").alias("person_pid"),
            F.coalesce("n_pids", F.lit(1)).alias("n_pids"),
        )
    )


def municipality_alias_candidates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Suggest new municipality aliases by fuzzy matching rare spellings to much more common ones.

    Candidates within two edits are ranked by edit distance, then descending frequency, then name.
    """
    spelling_counts = materialise(
        Registry(spark, snapshot_dir)
        .patients.groupBy(F.col("municipio_residencia").alias("spelling"))
        .agg(F.count("*").alias("n_rows"))
    ).where(F.col("spelling") != "")
    candidates = spelling_counts.where(F.col("n_rows") >= ALIAS_FREQUENCY_RATIO).toDF(
        "suggestion", "suggestion_rows"
    )
    tie_breaker = F.struct(-F.col("suggestion_rows"), "suggestion")
    match = F.struct("suggestion", "edits", "suggestion_rows")
    return (
        fuzzy_join(spelling_counts, "spelling", candidates, "suggestion", tie_breaker)
        .where(F.col("suggestion_rows") >= ALIAS_FREQUENCY_RATIO * F.col("n_rows"))
        .groupBy("spelling", "n_rows")
        .agg(F.min_by(match, F.struct("edits", tie_breaker)).alias("best"))
        .select("spelling", "n_rows", "best.*")
    )
