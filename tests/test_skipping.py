"""Tests for data skipping in key lookups and for splitting partitions as they grow."""

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortline.operators.rows import create_local_df
from cohortline.sources import layouts, skipping
from cohortline.sources.layouts import Parts
from cohortline.sources.tables import Store
from cohortline.streaming.feed import Feed
from cohortline.streaming.patients import stream_visit_spine
from tests.support import assert_rows_equal, make_respiratory_form, write_rows

VISITS_PER_PATIENT = 8


@pytest.fixture
def scanned(settings):
    """Return a function that collects a lookup and counts the rows output by its Parquet scans."""

    def collect_with_scan_count(df):
        settings({"spark.sql.adaptive.enabled": "false"})
        rows = df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        settings({"spark.sql.adaptive.enabled": "true"})
        nodes = map(leaves.apply, range(leaves.size()))
        scans = [node for node in nodes if "parquet" in node.nodeName()]
        return rows, sum(scan.longMetric("numOutputRows").value() for scan in scans)

    return collect_with_scan_count


def make_visits_df(spark, num_rows):
    pid = F.md5(F.expr(f"string(id div {VISITS_PER_PATIENT})")).alias("pid")
    return spark.range(num_rows, numPartitions=4).select(
        pid, F.col("id").alias("row_no")
    )


def write_visits_table(spark, output, num_rows, partitioning=None):
    table = Store(spark, output).table(
        f"visits_{num_rows}", partitioning or Parts.hashed("pid", 0)
    )
    table.write(make_visits_df(spark, num_rows))
    return table


def test_lookup_scans_similar_row_count_in_10x_larger_table(spark, output, scanned):
    batch_df = make_visits_df(spark, 100 * VISITS_PER_PATIENT)
    scan_counts = []
    for size in (80_000, 800_000):
        partitioning = Parts.hashed("pid", size // 10_000 * layouts.PART_BYTES)
        table = write_visits_table(spark, output, size, partitioning)
        table.replace(
            make_visits_df(spark, 2000).withColumn("row_no", -F.col("row_no")), ["pid"]
        )
        rows, rows_read = scanned(table.lookup(batch_df.select("pid")))
        assert_rows_equal(rows, batch_df.withColumn("row_no", -F.col("row_no")))
        scan_counts.append(rows_read)
    assert scan_counts[1] < 1.25 * scan_counts[0] < 150 * skipping.ROWS_PER_PAGE


def test_bloom_filters_skip_row_groups_when_batch_is_too_large_for_page_index(
    spark, output, scanned, monkeypatch
):
    for name, value in {
        "ROWS_PER_GROUP": 1024,
        "KEYS_PER_SCAN": 4,
        "MOST_SCANS": 2,
    }.items():
        monkeypatch.setattr(skipping, name, value)
    table = write_visits_table(spark, output, 300_000)
    batch_df = make_visits_df(spark, 30 * VISITS_PER_PATIENT)
    rows, rows_read = scanned(table.lookup(batch_df.select("pid")))
    assert_rows_equal(rows, batch_df)
    assert rows_read <= 32 * 1024
    column_chunks = duckdb.sql(
        f"FROM parquet_metadata('{table.folder.path}/*/*/*.parquet')"
    )
    key_hash_chunks = column_chunks.filter(f"path_in_schema = '{skipping.KEY_HASH}'")
    assert key_hash_chunks.aggregate(
        "bool_and(bloom_filter_offset IS NOT NULL)"
    ).fetchall() == [(True,)]


def test_form_lookup_scans_at_most_one_page_per_key(spark, output, scanned):
    table = write_visits_table(
        spark, output, 100_000, Parts.hashed_in_runs("row_no", 1024, 0)
    )
    rows, rows_read = scanned(
        table.lookup(spark.range(-1, 100_000, 9_999).toDF("row_no"))
    )
    assert sorted(row.row_no for row in rows) == list(range(9_998, 100_000, 9_999))
    assert rows_read <= len(rows) * skipping.ROWS_PER_PAGE


@pytest.mark.parametrize("most_keys", [3, 100])
def test_edge_case_keys_match_once_regardless_of_key_batching(
    spark, output, monkeypatch, most_keys
):
    for name, value in {
        "ROWS_PER_PAGE": 2,
        "KEYS_PER_SCAN": 2,
        "MOST_KEYS": most_keys,
    }.items():
        monkeypatch.setattr(skipping, name, value)
    pids = [
        None,
        "",
        " a",
        "A",
        "o'clock",
        "back\\slash",
        "ñ😀",
        "\0",
        "${x}",
        "unasked",
    ]
    rows = [(pid, day) for pid in pids for day in range(6)]
    table = Store(spark, output).table("t", Parts.hashed("pid, day", 0))
    table.write(create_local_df(spark, rows, "pid string, day int"))
    requested_keys = [row for row in rows if row[0] != "unasked" and row[1] < 4]
    keys_df = create_local_df(
        spark, [*requested_keys, *requested_keys, ("unknown", 1)], "pid string, day int"
    )
    assert_rows_equal(table.lookup(keys_df), requested_keys)
    assert table.lookup(keys_df.limit(0)).isEmpty()


def make_daily_visits_df(spark, num_days):
    """Build unsorted visits: ten per day for one hot-key patient and twenty per day for others."""
    pid = F.when(F.col("id") % 3 == 0, "catch-all").otherwise(
        F.expr("string(id div 8)")
    )
    return spark.range(30 * num_days).select(
        pid.alias("pid"), F.expr(f"id div 3 % {num_days} AS day")
    )


def spans(spark, rows):
    return create_local_df(spark, rows, "pid string, since int, until int")


def test_hot_key_range_scan_does_not_grow_with_history_length(spark, output, scanned):
    for num_days in (1_000, 10_000):
        table = Store(spark, output).table(
            f"days_{num_days}", Parts.hashed("pid", 0, order="day")
        )
        table.write(make_daily_visits_df(spark, num_days))
        table.append(
            create_local_df(spark, [("catch-all", 510)], "pid string, day long")
        )
        rows, rows_read = scanned(
            table.lookup_spans(spans(spark, [("catch-all", 500, 529)]))
        )
        assert sorted(row.day for row in rows) == sorted(
            [*range(500, 530)] * 10 + [510]
        )
        # Allow four extra pages: one at each end of the range and two shared with other keys.
        assert rows_read <= len(rows) + 4 * skipping.ROWS_PER_PAGE


@pytest.mark.parametrize("limit", [{}, {"MOST_SCANS": 1}, {"MOST_KEYS": 1}], ids=str)
def test_edge_case_ranges_return_each_row_once(spark, output, monkeypatch, limit):
    for name, value in ({"ROWS_PER_PAGE": 2, "SPANS_PER_SCAN": 1} | limit).items():
        monkeypatch.setattr(skipping, name, value)
    rows = [
        (pid, day)
        for pid in (None, "", "A", "unasked")
        for day in (None, 3, *range(-3, 9))
    ]
    table = Store(spark, output).table("t", Parts.hashed("pid", 0, order="day"))
    table.write(create_local_df(spark, rows, "pid string, day int"))
    overlapping_ranges = [
        ("A", -2, 3),
        ("A", -2, 3),
        ("A", 0, 1),
        ("A", 3, 4),
        ("A", 7, 7),
    ]
    unmatched_ranges = [("", 5, 4), ("", None, 4), ("", 1, None), ("unknown", 0, 9)]
    ranges_df = spans(spark, [*overlapping_ranges, *unmatched_ranges, (None, 8, 99)])
    expected_days = [-2, -1, 0, 1, 2, 3, 3, 4, 7]
    assert_rows_equal(
        table.lookup_spans(ranges_df),
        [(None, 8), *(("A", day) for day in expected_days)],
    )
    assert table.lookup_spans(ranges_df.limit(0)).isEmpty()


def test_range_lookup_excludes_superseded_rows(spark, output):
    table = Store(spark, output).table("t", Parts.hashed("pid", 0, order="day"))
    table.write(make_daily_visits_df(spark, 100))
    table.replace(
        create_local_df(spark, [("catch-all", 70)], "pid string, day long"), ["pid"]
    )
    assert table.lookup_spans(spans(spark, [("catch-all", 0, 69)])).isEmpty()
    assert_rows_equal(
        table.lookup_spans(spans(spark, [("catch-all", 0, 70)])), [("catch-all", 70)]
    )
    with pytest.raises(ValueError, match="without an order"):
        write_visits_table(spark, output, 10).lookup_spans(spans(spark, [("A", 0, 1)]))


def get_partition_sizes(table):
    sizes = {}
    for partition_dir in map(Path, table.current_folders()):
        size_bytes = sum(
            file.stat().st_size for file in partition_dir.glob("*.parquet")
        )
        sizes[partition_dir.name] = sizes.get(partition_dir.name, 0) + size_bytes
    return list(sizes.values())


def test_initially_empty_stream_keeps_partitions_near_target_size(
    spark, empty_snapshot, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(layouts, "PART_BYTES", 100_000)
    monkeypatch.setattr(layouts, "FEWEST_PARTS", 1)
    rng, pids, partition_counts = random.Random(0), [], []
    for table in ("esc_val_ela", "datos_antro"):
        (tmp_path / table).mkdir()
    for batch_id, size in enumerate([1_500, 6_000, 1_000, 20_000]):
        pids += [f"{rng.getrandbits(128):x}" for _ in range(size)]
        forms = [make_respiratory_form(pid, "1-1-2022") for pid in pids[-size - 100 :]]
        write_rows(tmp_path / f"fun_res/{batch_id}.parquet", "fun_res", forms)
        spine_df = stream_visit_spine(
            spark, empty_snapshot, output, feed=Feed(str(tmp_path))
        )
        sizes = get_partition_sizes(Store(spark, output).table("live_visit_spine"))
        assert (
            0.5
            < min(sizes) / layouts.PART_BYTES
            <= max(sizes) / layouts.PART_BYTES
            < 1.6
        )
        partition_counts.append(len(sizes))
    assert (
        partition_counts[0] == 1
        and partition_counts[1] == partition_counts[2]
        and partition_counts[3] > 8
    )
    assert sorted(row.pid for row in spine_df.collect()) == sorted(pids)


def test_repeatedly_replacing_same_rows_does_not_add_partitions(
    spark, output, monkeypatch
):
    monkeypatch.setattr(layouts, "PART_BYTES", 30_000)
    table = write_visits_table(spark, output, 20_000)
    partition_counts = set()
    for _ in range(3):
        table.replace(make_visits_df(spark, 20_000), ["pid"])
        partition_counts.add(len(get_partition_sizes(table)))
    assert max(partition_counts) <= 10
    assert table.read().count() == 20_000
