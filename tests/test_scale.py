"""Properties of the plans that matter on a large cluster."""

import re
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from cohortline.operators.rows import filter_by_year
from cohortline.plans import form_quality, outcomes, population, progression, visits
from cohortline.plans.curation import curate_functional
from cohortline.registry import Registry
from cohortline.sources import storage
from cohortline.sources.schemas import SCHEMAS
from cohortline.streaming import patients
from cohortline.streaming.feed import Feed
from tests.support import assessment, make_nutrition_form, write_rows

# A cluster in miniature: nothing fits a broadcast, and a few kilobytes make a skewed partition.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}
# HotSpot does not compile methods with more bytecode than this.
JIT_LIMIT = 8000


def get_explain_output(rows, capsys, mode="simple"):
    rows.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def hot_snapshot(tmp_path_factory):
    """One patient has a third of the assessments, all on one day, and a third of the weighings."""
    folder = tmp_path_factory.mktemp("hot")
    for table in SCHEMAS.keys() - {"esc_val_ela", "datos_antro"}:
        rows = [{"pid": "hot", "fecha_diagnostico_ela": "1-1-2011"}] * (
            table == "datos_clinicos"
        )
        rows += [{"pid": "hot"}] * (table == "pacientes")
        rows += [{"form_table": "datos_antro", "id": "1", "field": "peso"}] * (
            table == "patches"
        )
        write_rows(folder / f"{table}.parquet", table, rows)
    for part in range(4):
        assessments, weighings = [], []
        for n in range(part * 6000, (part + 1) * 6000):
            day = f"{date(2012, 1, 1) + timedelta(n % 3000):%d-%m-%Y}"
            ordinary = str(n // 9), str(n), day
            pid, form_id, assessed = ordinary if n % 3 else ("hot", None, "1-1-2022")
            assessments.append(assessment(pid, assessed, row_no=n))
            weighings.append(
                make_nutrition_form(pid, day, row_no=n, id=form_id, peso=str(n))
            )
        write_rows(
            folder / f"esc_val_ela.parquet/{part}.parquet", "esc_val_ela", assessments
        )
        write_rows(
            folder / f"datos_antro.parquet/{part}.parquet", "datos_antro", weighings
        )
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        visits.kings_stage,
        visits.peg_state_timeline,
        visits.assessments_with_measurements,
        visits.first_assessments,
        visits.earliest_assessments,
        form_quality.chronology_violations,
        form_quality.same_day_conflicts,
        population.approx_score_percentiles,
        progression.weight_loss_trajectory,
    ],
    ids=lambda job: job.__name__,
)
def test_joins_on_a_hot_key_are_split(spark, hot_snapshot, settings, capsys, job):
    settings(NO_BROADCAST_CONF)
    result = job(spark, hot_snapshot)
    result.collect()
    plan = get_explain_output(result, capsys)
    assert "skew=true" in plan
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "job",
    [
        patients.stream_visit_spine,
        patients.stream_peg_state,
        patients.stream_first_visit_cohort,
    ],
    ids=lambda job: job.__name__,
)
def test_streams_split_a_hot_form_id_and_reduce_a_hot_day_before_it_is_shuffled(
    spark, hot_snapshot, settings, capsys, monkeypatch, output, job
):
    settings(NO_BROADCAST_CONF)
    store_in, plans = storage.store_in, []

    def recording(folder, rows):
        rows.collect()
        plans.append(get_explain_output(rows, capsys).split("== Initial Plan ==")[0])
        return store_in(folder, rows)

    monkeypatch.setattr(storage, "store_in", recording)
    job(spark, hot_snapshot, output, feed=Feed(replay_batches=1))
    as_streamed, reduced = plans[:2]
    assert "Exchange" not in as_streamed
    assert not list(Path(output, "progress").glob("*/state"))
    assert "skew=true" in reduced
    assert re.search(r"Exchange hashpartitioning\(pid#.*\n.*Aggregate", reduced)


@pytest.mark.parametrize(
    "job",
    [
        visits.kings_stage,
        visits.bmi_backfill,
        visits.assessments_with_measurements,
        progression.monthly_score_grid,
        progression.score_changes,
        progression.support_episodes,
        progression.weight_loss_trajectory,
    ],
    ids=lambda job: job.__name__,
)
def test_only_aggregates_are_shuffled_by_patient_alone(
    spark, small_snapshot, capsys, job
):
    lines = get_explain_output(job(spark, small_snapshot), capsys).splitlines()
    steps = [line for line in lines if not re.search(r"- (Project|Filter) ", line)]
    by_patient = re.compile(r"Exchange hashpartitioning\(pid#\d+, (device#\d+, )?\d+\)")
    inputs = [below for step, below in pairwise(steps) if by_patient.search(step)]
    assert inputs
    assert all("Aggregate" in step for step in inputs)


def test_the_spine_reads_only_keys_of_nutrition_forms(spark, small_snapshot, capsys):
    plan = get_explain_output(
        Registry(spark, small_snapshot).visit_spine, capsys, "formatted"
    )
    assert "struct<id:string,pid:string,fecha_visita_datos_antro:string>" in plan


@pytest.mark.parametrize(
    ("job", "read_raw"),
    [
        (outcomes.time_to_milestones, "esc_val_ela"),
        (outcomes.lost_to_follow_up, "fun_res"),
    ],
)
def test_outcome_jobs_parse_no_visit_table_twice(
    spark, small_snapshot, capsys, job, read_raw
):
    plan = get_explain_output(job(spark, small_snapshot), capsys, "formatted")
    scans = re.findall(
        r"ReadSchema: .*fecha_visita_(esc_val_ela|fun_res|datos_antro)", plan
    )
    assert scans == [read_raw]


def test_a_year_filter_reaches_the_scan_of_a_stored_table(
    spark, small_snapshot, capsys
):
    stored = curate_functional(spark, small_snapshot)
    plan = get_explain_output(
        filter_by_year(stored, "fecha_visita", 2022), capsys, "formatted"
    )
    assert "GreaterThanOrEqual(fecha_visita,2022-01-01)" in plan


@pytest.mark.parametrize(
    "view", ["functional", "scored_visits", "daily_scores", "patient_summary"]
)
def test_code_for_the_largest_table_is_small_enough_to_be_compiled(
    spark, small_snapshot, settings, capsys, view
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    code = get_explain_output(
        getattr(Registry(spark, small_snapshot), view), capsys, "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT
