"""Partitioning and bucketing of stored tables, to reduce reads on update and shuffles on join."""

from cohortline.operators.carry import day_order_sql
from cohortline.registry.curation import VISIT_KEYS
from cohortline.registry.forms import FUNCTIONAL, PATCHED_FORMS, VISIT_FORMS
from cohortline.registry.views import Registry
from cohortline.sources.layouts import BucketSpec, Parts

# Forms entered around the same time tend to change together, so each range of consecutive
# forms shares a partition.
FORMS_PER_RUN = 1024

# Wide tables are bucketed by join key: raw forms join to patches on id, and assessments join to
# PEG states on patient and visit date.
BUCKETS = {
    **{form.table: BucketSpec(["id"]) for form in PATCHED_FORMS},
    "curate_functional": BucketSpec(VISIT_KEYS),
}


def partition_by_form(registry: Registry) -> Parts:
    """Return the partitioning for a table looked up by assessment ``row_no``."""
    return Parts.hashed_in_runs(
        "row_no", FORMS_PER_RUN, registry.size(FUNCTIONAL.table)
    )


def partition_by_patient(registry: Registry, *extra_keys: str) -> Parts:
    """Return the partitioning for a table looked up by ``pid`` and any extra key columns."""
    size = registry.size(*(form.table for form in VISIT_FORMS))
    return Parts.hashed(", ".join(["pid", *extra_keys]), size)


def partition_by_timeline(registry: Registry, *extra_keys: str) -> Parts:
    """Like ``partition_by_patient``, but sorted by visit date (nulls last) for range lookups."""
    return partition_by_patient(registry, *extra_keys)._replace(
        order=day_order_sql("fecha_visita")
    )
