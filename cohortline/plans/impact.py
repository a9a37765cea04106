"""Impact analysis of manual corrections on the published tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.concurrency import run_for_each_key
from cohortline.operators.columns import quoted
from cohortline.operators.joins import semi_join
from cohortline.operators.rows import filter_by_year, union_by_name, union_with_label
from cohortline.registry import Registry, cohorts, curation
from cohortline.registry.forms import PATCHED_FORMS
from cohortline.registry.scoring import score_visits
from cohortline.registry.timeline import peg_answers, visit_days
from cohortline.sources.schemas import SNAPSHOT_TABLES
from cohortline.sources.storage import ScratchScope
from cohortline.sources.tables import Store

_BEFORE, _AFTER = "_n_before", "_n_after"


def _affected_patients(versions: Mapping[str, Registry]) -> DataFrame:
    """Return the IDs of patients who are excluded or have a patched form in either version."""
    corrected = versions["after"]
    patches = corrected.raw("patches")
    forms_with_patches = {
        form.table: semi_join(
            corrected.raw(form.table), curation.patches_for_form(patches, form)[["id"]]
        )
        for form in PATCHED_FORMS
    }
    pid_dfs = [curation.excluded_pids(corrected.raw("exclusions"))]
    for registry in versions.values():
        subset = registry.with_tables(forms_with_patches)
        pid_dfs += [subset.nutrition.select("pid"), subset.respiratory.select("pid")]
    return union_by_name(pid_dfs).distinct()


def _curate_inputs(
    versions: Mapping[str, Registry],
) -> dict[tuple[str, ...], DataFrame]:
    """Select the curated columns required by the outputs.

    Corrections do not affect the patient and functional tables, so both versions share them.
    """
    tables = {
        ("patients",): versions["after"].patients.select("pid", "nhc", "cip"),
        ("functional",): versions["after"].functional,
    }
    for version, registry in versions.items():
        clinical = registry.clinical.select(
            "pid", "fecha_diagnostico", "estudio_gen_kennedy"
        )
        tables["clinical", version] = clinical
        tables["nutrition", version] = peg_answers(registry.nutrition)
        tables["respiratory", version] = visit_days(registry.respiratory)
    return tables


def _build_outputs(
    inputs: Mapping[tuple[str, ...], DataFrame],
    version: str,
    regions: Mapping,
    year: int,
) -> dict[str, DataFrame]:
    functional = inputs["functional",]
    nutrition = inputs["nutrition", version]
    spine = visit_days(functional, nutrition, inputs["respiratory", version]).distinct()
    reports = cohorts.standard_reports(
        inputs["patients",], inputs["clinical", version], spine
    )
    return {
        "visit_spine": spine,
        "scored_visits": score_visits(functional, nutrition, regions).drop(
            "kings_visit"
        ),
        **{
            name: filter_by_year(df, df.columns[-1], year)
            for name, df in reports.items()
        },
    }


def _count_rows_by_side(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in ``before_df`` and ``after_df``."""
    is_before = F.col("_version") == "before"
    return (
        union_with_label("_version", {"before": before_df, "after": after_df})
        .groupBy(*map(quoted, before_df.columns))
        .agg(F.count_if(is_before).alias(_BEFORE), F.count_if(~is_before).alias(_AFTER))
    )


def _differing_rows(row_counts: DataFrame) -> DataFrame:
    delta = F.col(_AFTER) - F.col(_BEFORE)
    change_type = F.when(delta > 0, "added").otherwise("removed")
    exploded_change = F.explode(
        F.array_repeat(change_type, F.abs(delta).cast("int"))
    ).alias("change")
    return (
        row_counts.where(delta != 0).select(exploded_change, "*").drop(_BEFORE, _AFTER)
    )


def correction_impact(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str | None = None,
    *,
    year: int = cohorts.REPORT_YEAR,
) -> DataFrame:
    """Report how patches and exclusions change each patient's visits, scores and report rows.

    Diffs the visit spine, the scored visits and the year's three reports with and without
    corrections. A changed row counts as one removal and one addition, and the full rows are
    published under ``impact/``. Returns the counts for every output and patient with a change.

    Only patients referenced by a correction are compared, since other patients' rows cannot
    change. If the corrections alter the table-wide King's regions, all patients are compared.
    """
    corrected = Registry(spark, snapshot_dir)
    store = Store(spark, output_dir)
    corrected.open(*SNAPSHOT_TABLES)
    empty_corrections = {
        name: corrected.raw(name).limit(0) for name in ("patches", "exclusions")
    }
    versions = {"before": corrected.with_tables(empty_corrections), "after": corrected}
    regions = run_for_each_key(
        spark, versions, lambda name: versions[name].table_wide_regions
    )
    curated = _curate_inputs(versions)
    with ScratchScope() as scratch:
        if regions["before"] == regions["after"]:
            affected_pids = scratch.store(_affected_patients(versions))
            curated = {key: semi_join(df, affected_pids) for key, df in curated.items()}
        inputs = run_for_each_key(
            spark, curated, lambda key: scratch.store(curated[key])
        )
        before, after = (
            _build_outputs(inputs, name, regions[name], year) for name in versions
        )

        def diff_output(name: str) -> DataFrame:
            row_counts = scratch.store(_count_rows_by_side(before[name], after[name]))
            store.write(f"impact/{name}", _differing_rows(row_counts))
            return row_counts.select("pid", _BEFORE, _AFTER)

        n_unchanged = F.sum(F.least(_BEFORE, _AFTER))
        summary = (
            union_with_label(
                "output_name", run_for_each_key(spark, before, diff_output)
            )
            .groupBy("output_name", "pid")
            .agg(
                F.sum(_BEFORE).alias("n_before"),
                F.sum(_AFTER).alias("n_after"),
                (F.sum(_BEFORE) - n_unchanged).alias("n_removed"),
                (F.sum(_AFTER) - n_unchanged).alias("n_added"),
            )
        )
        return store.write(
            "correction_impact", summary.where("n_removed + n_added > 0")
        )
