"""Jobs that publish the curated form tables and quarantine rejected forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key
from cohortline.operators.joins import semi_join
from cohortline.operators.rows import union_with_label
from cohortline.registry import Registry, curation
from cohortline.registry.corrections import (
    check_exclusions,
    check_patches,
    publish_corrected,
)
from cohortline.registry.curation import (
    VISIT_KEYS,
    VISIT_ORDER,
    excluded_pids,
    rejected_visit_forms,
)
from cohortline.registry.forms import CLINICAL, NUTRITION, RESPIRATORY, VISIT_FORMS
from cohortline.registry.layout import BUCKETS
from cohortline.sources.tables import Store


def curate_patients(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the typed, standardised patient table.

    The levels of each category, and whether they are ordered, are stored as field metadata.
    """
    patients = Registry(spark, snapshot_dir).patients
    return Store(spark, output_dir).write("curate_patients", patients)


def curate_clinical(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish typed history, phenotype, onset and genetics data, without the excluded patients.

    Exclusions that match no form are reported and fail the job if ``strict`` is set.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    clinical = registry.clinical
    return publish_corrected(
        lambda: store.write("curate_clinical", clinical),
        check_exclusions(registry),
        store.table("failed_exclusions"),
        strict=strict,
    )


def curate_nutrition(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish patched, typed nutrition visits with body mass index, sorted by patient and date.

    Patches that cannot be applied are reported and fail the job if ``strict`` is set.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    visits = registry.nutrition
    return publish_corrected(
        lambda: store.write("curate_nutrition", visits, sort_by=VISIT_ORDER),
        check_patches(registry, [NUTRITION]),
        store.table("failed_nutrition_patches"),
        strict=strict,
    )


def curate_respiratory(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish patched, typed respiratory visits with below-limit flags, sorted by patient and date.

    Patches that cannot be applied are reported and fail the job if ``strict`` is set.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    visits = registry.respiratory
    return publish_corrected(
        lambda: store.write("curate_respiratory", visits, sort_by=VISIT_ORDER),
        check_patches(registry, [RESPIRATORY]),
        store.table("failed_respiratory_patches"),
        strict=strict,
    )


def repatch_stored_forms(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the curated nutrition and respiratory tables after the patch list has changed.

    The first run on a snapshot stores both raw tables bucketed by form ID. Later runs shuffle only
    the patches, regardless of how many there are. Publishes both curated tables, unsorted, under
    ``repatched/``, and returns their keys and main columns.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    transforms = {
        RESPIRATORY.table: curation.respiratory,
        NUTRITION.table: curation.nutrition,
    }
    patches = registry.raw("patches")

    def repatch_table(name: str) -> DataFrame:
        bucketed_table = store.table(f"forms_by_id/{name}", BUCKETS[name])
        lineage = {"inputs": registry.fingerprint(name)}
        if bucketed_table.properties() != lineage:
            bucketed_table.write(registry.raw(name), properties=lineage)
        return store.write(
            f"repatched/{name}",
            transforms[name](bucketed_table.read_in_place(), patches),
        )

    curated_df = union_with_label(
        "form_table", run_for_each_key(spark, transforms, repatch_table)
    )
    summary_columns = ("pcf", "portador_vmni", "peso", "portador_peg")
    return curated_df.select("form_table", "row_no", *VISIT_KEYS, *summary_columns)


def curate_functional(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish typed assessments, dropping blank forms and manually entered totals."""
    assessments = Registry(spark, snapshot_dir).functional
    return Store(spark, output_dir).write("curate_functional", assessments)


def union_visit_forms(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the union of the three curated visit form tables, keeping all their columns.

    Returns the shared keys and two representative columns from each form type.
    """
    forms = union_with_label("form_table", Registry(spark, snapshot_dir).visit_forms)
    summary_columns = (
        "caminar",
        "kings_r",
        "pcf",
        "portador_vmni",
        "peso",
        "portador_peg",
    )
    published_df = Store(spark, output_dir).write("union_visit_forms", forms)
    return published_df.select("form_table", "row_no", *VISIT_KEYS, *summary_columns)


def rejected_forms(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw form dropped by curation, with all its columns and a rejection reason.

    A table's raw rows are exactly its curated rows plus its rejected rows.
    """
    registry = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    excluded_df = semi_join(
        registry.raw(CLINICAL.table), excluded_pids(registry.raw("exclusions"))
    )
    rejected = {
        CLINICAL.table: excluded_df.withColumn("reason", F.lit("excluded")),
        **{
            f.table: rejected_visit_forms(registry.raw(f.table), f) for f in VISIT_FORMS
        },
    }

    def quarantine(table: str) -> DataFrame:
        return store.write(f"rejected/{table}", rejected[table]).select(
            "row_no", "pid", "reason"
        )

    return union_with_label("form_table", run_for_each_key(spark, rejected, quarantine))
