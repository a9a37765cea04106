"""Test the generic operators against brute-force implementations on random rows."""

import random
import re
from datetime import date, timedelta
from itertools import pairwise
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from cohortline.operators import components, spelling
from cohortline.operators.carry import attach_nearest, forward_fill
from cohortline.operators.components import connected_components
from cohortline.operators.joins import null_safe_join, semi_join, anti_join
from cohortline.operators.numbering import with_row_number
from cohortline.operators.rows import (
    earliest_rows,
    filter_by_year,
    latest_rows,
    create_local_df,
    sort_rows,
    union_with_label,
)
from tests.support import assert_rows_equal

VISITS_SCHEMA = "key string, day date, row_no bigint, a int, b string"
TIMELINE_KWARGS = {"key": "key", "date_column": "day", "row_number": "row_no"}


def generate_random_visits(seed, size=300):
    rng = random.Random(seed)
    dates = [None, *(date(2020, 1, 1) + timedelta(n) for n in range(0, 200, 5))]
    return [
        (
            rng.choice(["hot", "hot", "a", "b", "", None]),
            rng.choice([*dates, *dates[:2] * 10]),
            row_no,
            rng.choice([None, None, None, 0, 1, 2]),
            rng.choice([None, None, "", "x"]),
        )
        for row_no in [*rng.sample(range(-size, size), size), -(2**63), 2**63 - 1]
    ]


def sort_chronologically(rows):
    return sorted(rows, key=lambda row: (row[1] or date.max, row[2]))


def test_joins_are_null_safe(spark):
    left_df = create_local_df(
        spark, [("a", 1), (None, 2), ("", 3)], "key string, n int"
    )
    right_df = create_local_df(
        spark, [(None, "x"), (None, "y"), ("a", "z")], "key string, v string"
    )
    matched_rows = [("a", 1, "z"), (None, 2, "x"), (None, 2, "y")]
    assert_rows_equal(null_safe_join(left_df, right_df, ["key"], "inner"), matched_rows)
    assert_rows_equal(
        null_safe_join(left_df, right_df, ["key"]), [*matched_rows, ("", 3, None)]
    )
    assert_rows_equal(semi_join(left_df, right_df.select("key")), [("a", 1), (None, 2)])
    assert_rows_equal(anti_join(left_df, right_df.select("key")), [("", 3)])


def test_union_fills_missing_columns_with_null(spark):
    dfs = {"x": spark.sql("SELECT 1 a, 2 b"), "y": spark.sql("SELECT 'c' c, 3 a")}
    assert_rows_equal(
        union_with_label("source", dfs), [("x", 1, 2, None), ("y", 3, None, "c")]
    )


def test_sorting_puts_nulls_last(spark):
    rows = generate_random_visits(0)
    sorted_rows = sort_rows(
        create_local_df(spark, rows, VISITS_SCHEMA), "day", "row_no"
    ).collect()
    assert list(map(tuple, sorted_rows)) == sort_chronologically(rows)


@pytest.mark.parametrize("year", [21, 2022, 9999])
def test_filter_by_year_includes_first_and_last_day(spark, year):
    expected = [(date(year, 1, 1),), (date(year, 12, 31),)]
    dates_df = create_local_df(
        spark, [*expected, (date(year - 1, 12, 31),), (None,)], "day date"
    )
    assert_rows_equal(filter_by_year(dates_df, "day", year), expected)


def test_latest_and_earliest_rows(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("a", 2, None),
        ("a", None, "z"),
        (None, None, "w"),
    ]
    df = create_local_df(spark, rows, "key string, n int, v string")
    assert_rows_equal(latest_rows(df, ["key"], ["n"]), [rows[2], rows[4]])
    assert_rows_equal(earliest_rows(df, ["key"], "n"), [rows[0], rows[1], rows[4]])


@pytest.mark.parametrize("n", [1, 2, 7, 2000])
def test_earliest_rows_match_brute_force_ranking(spark, n):
    rows = [
        *generate_random_visits(2),
        ("few", None, -1, 0, ""),
        ("few", date(2020, 1, 1), -2, 0, ""),
    ]
    key_dates = [(key, day or date.max) for key, day, *_ in rows]
    ranks = [
        1
        + sum(
            key == other_key and other_day < day for other_key, other_day in key_dates
        )
        for key, day in key_dates
    ]
    expected = [
        (*row, rank) for row, rank in zip(rows, ranks, strict=True) if rank <= n
    ]
    df = create_local_df(spark, rows, VISITS_SCHEMA)
    assert_rows_equal(earliest_rows(df, ["key"], "day", n, "rank"), expected)


def test_earliest_rows_applies_partial_group_limit_before_shuffle(spark, capsys):
    earliest_rows(
        create_local_df(spark, generate_random_visits(2), VISITS_SCHEMA),
        ["key"],
        "day",
        3,
    ).explain()
    limit_below_shuffle = (
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .*, 3, Partial"
    )
    assert re.search(limit_below_shuffle, capsys.readouterr().out)


@pytest.mark.parametrize("first_block", [1, 40, 1_000_000])
def test_forward_fill_is_independent_of_block_size(spark, first_block):
    rows = generate_random_visits(1)
    expected = []
    last_values = {}
    for key, day, row_no, *values in sort_chronologically(rows):
        value_pairs = zip(last_values.get(key, (None, None)), values, strict=True)
        last_values[key] = [old if new is None else new for old, new in value_pairs]
        expected.append((key, day, row_no, *last_values[key]))

    def apply_fill(df):
        return forward_fill(df, ["a", "b"], **TIMELINE_KWARGS, first_block=first_block)

    assert_rows_equal(
        apply_fill(create_local_df(spark, rows, VISITS_SCHEMA).repartition(3)), expected
    )
    assert_rows_equal(
        apply_fill(create_local_df(spark, expected, VISITS_SCHEMA)), expected
    )


def test_attaches_nearest_row_within_tolerance(spark):
    rows = generate_random_visits(2)
    source_rows = generate_random_visits(3, size=90)

    def find_nearest_row_no(key, day):
        candidates = [
            (abs((source_row[1] - day).days), source_row[1], -source_row[2])
            for source_row in source_rows
            if key is not None and source_row[0] == key and day and source_row[1]
        ]
        return -min(candidates)[2] if candidates and min(candidates)[0] <= 10 else None

    source_dfs = {"match": create_local_df(spark, source_rows, VISITS_SCHEMA)}
    matched_df = attach_nearest(
        create_local_df(spark, rows, VISITS_SCHEMA),
        source_dfs,
        **TIMELINE_KWARGS,
        within_days=10,
    )
    assert_rows_equal(
        matched_df.select("row_no", "match.row_no"),
        [(r[2], find_nearest_row_no(*r[:2])) for r in rows],
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    labels = sorted([*(f"v{n}" for n in range(200)), "V", " ", "é", "～", "\U0001f600"])
    expected = [(g, label, n) for g in "ab" for n, label in enumerate(labels, start=1)]
    df = create_local_df(
        spark, [row[:2] for row in reversed(expected)], "g string, label string"
    )
    assert_rows_equal(with_row_number(df, "g", "label", "n"), expected)


@pytest.mark.parametrize("shape", ["chain", "sorted chain", "hub", "random"])
def test_connected_components_match_union_find(spark, monkeypatch, shape):
    monkeypatch.setattr(components, "BROADCAST_EDGES", 150)
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 200)
    edges = {
        "chain": list(pairwise(nodes)),
        "sorted chain": list(pairwise(sorted(nodes))),
        "hub": [(max(nodes), node) for node in nodes],
        "random": [tuple(rng.choices(nodes, k=2)) for _ in range(120)] * 2,
    }[shape]
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a int, b int")), expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_fuzzy_join_finds_all_matches_for_any_string_length(spark):
    rng = random.Random(5)
    alphabet = "abc ·éЖ€\U0001f600"

    def add_typos(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice([*alphabet, *[""] * 6])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [0, 1, 2, 3, 8, 9, 31, 32, *range(38, 44), 97]
    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    left_texts, right_texts = (
        {add_typos(text) for text in base_texts for _ in range(14)} for _ in range(2)
    )
    pairs = [
        (a, b) for a in left_texts for b in right_texts if abs(len(a) - len(b)) < 3
    ]
    distances = [(a, b, edit_distance(a, b)) for a, b in pairs]
    matches_df = spelling.fuzzy_join(
        create_local_df(spark, [(text,) for text in left_texts], "a string"),
        "a",
        create_local_df(spark, [(text,) for text in right_texts], "b string"),
        "b",
    )
    assert_rows_equal(matches_df, [pair for pair in distances if pair[2] <= 2])


def test_fuzzy_join_preference_prunes_pairs_but_keeps_best_match_per_distance(spark):
    rng = random.Random(6)
    texts = sorted(
        {"".join(rng.choices("abcdefgé", k=rng.randint(1, 4))) for _ in range(700)}
    )
    ranked_texts = list(
        zip(texts, rng.sample(range(len(texts)), len(texts)), strict=True)
    )
    all_pairs = [
        (a, b, rank, edit_distance(a, b)) for a in texts for b, rank in ranked_texts
    ]
    matches = spelling.fuzzy_join(
        create_local_df(spark, [(text,) for text in texts], "a string"),
        "a",
        create_local_df(spark, ranked_texts, "b string, rank int"),
        "b",
        preference=F.col("rank"),
    ).collect()

    def get_best_matches(pairs, max_distance):
        worst_first = sorted(pairs, key=lambda pair: -pair[2])
        return {a: b for a, b, _, distance in worst_first if distance <= max_distance}

    assert get_best_matches(matches, 1) == get_best_matches(all_pairs, 1)
    assert get_best_matches(matches, 2) == get_best_matches(all_pairs, 2)
    assert len(matches) < sum(pair[3] <= 2 for pair in all_pairs) / 3


def test_candidate_pairs_scale_linearly_for_long_names_with_common_prefix(spark):
    rng = random.Random(7)
    prefix = "SANT JOAN DE LES ABADESSES DE DALT, "
    names = [prefix + "".join(rng.choices(ascii_uppercase, k=12)) for _ in range(4000)]
    common_names = [(name, rank) for rank, name in enumerate(names[:2000])]
    rare_names = [
        (names[-1 - n] if n % 10 else f"{name[:40]}?{name[41:]}",)
        for name, n in common_names
    ]
    pairs_by_size = {}
    for size in (2000, 1000, 500):
        left_df = create_local_df(spark, rare_names[:size], "a string")
        right_df = create_local_df(spark, common_names[:size], "b string, rank int")
        pairs_by_size[size] = spelling.candidate_pairs(
            left_df, "a", right_df, "b", F.col("rank")
        ).collect()
    assert (
        len(pairs_by_size[2000])
        < 2.1 * len(pairs_by_size[1000])
        < 4.4 * len(pairs_by_size[500])
    )
    assert_rows_equal(
        set(pairs_by_size[500]), left_df.join(right_df, F.levenshtein("a", "b", 2) >= 0)
    )
