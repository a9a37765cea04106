"""Tests for containment search against exact containment, using synthetic benchmark items."""

import random
import re
import time
import tracemalloc
from functools import cache

import pyarrow as pa
import pytest

from cohortline.llm import jobs
from cohortline.llm.containment import ContainmentIndex
from cohortline.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from cohortline.operators.rows import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import assert_rows_equal


@cache
def words_of(text):
    return re.findall(r"[^\s!-/:-@\[-`{-~]+", (text or "").lower(), re.ASCII)


@cache
def shingles(text, width):
    words = words_of(text)
    return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}


def find_exact_matches(rows, items):
    widths = [(item_id, text, min(len(words_of(text)), 5)) for item_id, text in items]
    shingled_items = [
        (item_id, shingles(text, width), width)
        for item_id, text, width in widths
        if width
    ]
    return {
        (doc_id, item_id, containment)
        for doc_id, text in rows
        for item_id, item_shingles, width in shingled_items
        if (
            containment := len(item_shingles & shingles(text, width))
            / len(item_shingles)
        )
        >= 0.5
    }


def build_index(items):
    return ContainmentIndex(pa.array(range(len(items))), pa.array(items), 0.5, 5)


def find_index_matches(index, texts):
    results = index.search(pa.array(texts)).to_pylist()
    return {
        (n, *match.values()) for n, matches in enumerate(results) for match in matches
    }


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_job_matches_exact_containment(spark, corpus_dir, corpus, corpus_texts):
    matches = find_exact_matches(
        corpus_texts.items(), corpus.sql("FROM benchmark").fetchall()
    )
    scores_by_doc = {
        n: [score for doc_id, _, score in matches if doc_id == n] for n in corpus_texts
    }
    expected = [
        (n, bool(scores), len(scores), max(scores, default=0.0))
        for n, scores in scores_by_doc.items()
    ]
    assert matches
    assert_rows_equal(jobs.contamination_flags(spark, corpus_dir), expected)


def test_finds_half_contained_items_of_any_length_at_any_offset():
    rng = random.Random(0)
    items = [
        generate_text(size, f"item {size}") for size in [*range(5, 140), 300, 1100]
    ]
    halves = [" ".join(item.split()[: (len(item.split()) + 5) // 2]) for item in items]
    texts = [
        f"{generate_text(rng.randint(0, 900), half)} {half} {generate_text(200, 0)}"
        for half in halves
    ]
    pairs = find_index_matches(build_index(items), texts)
    assert pairs == find_exact_matches(enumerate(texts), enumerate(items))
    assert len(pairs) == len(items)


def test_finds_items_shorter_than_a_shingle_in_long_texts():
    items = [generate_text(1 + n % 4, n, "de") for n in range(40)]
    texts = [
        f"{generate_text(n * 30, n)} {items[n].upper()}? {generate_text(n % 2 * 500, 0)}"
        for n in range(40)
    ]
    texts += [
        *items,
        *(" ".join(reversed(item.split())) for item in items),
        "",
        generate_text(900, 1),
    ]
    pairs = find_index_matches(build_index(items), texts)
    assert pairs == find_exact_matches(enumerate(texts), enumerate(items))
    assert pairs >= {(n, n, 1.0) for n in range(40)}


def test_shared_item_prefix_keeps_full_recall_within_time_and_memory_limits():
    prefix = generate_text(12, "instruction")
    items = [
        f"{prefix} {generate_text(9 + n % 30, f'item {n}')}" for n in range(20_000)
    ]
    items += [prefix, f"{prefix} {generate_text(8, 'half shared')}"]
    excerpts = [
        " ".join(item.split()[: (len(item.split()) + 5) // 2]) for item in items[:15]
    ]
    excerpts += [prefix] * 600
    texts = [
        f"{generate_text(150, n)} {excerpt} {generate_text(100, -n)}"
        for n, excerpt in enumerate(excerpts)
    ]
    index = build_index(items)
    start_time = time.process_time()
    tracemalloc.start()
    pairs, (_, peak) = find_index_matches(index, texts), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        sum(map(len, texts)) > 1e6
        and time.process_time() - start_time < 2
        and peak < 50e6
    )
    expected = find_exact_matches(enumerate(texts[:20]), enumerate(items))
    assert {pair for pair in pairs if pair[0] < 20} == expected
    assert {pair[:2] for pair in pairs} >= {(n, n) for n in range(15)}


@pytest.mark.parametrize("block_bytes", [3000, 1 << 20])
def test_edge_case_rows_and_items_with_single_or_multiple_blocks(spark, block_bytes):
    short = generate_text(14, 1)
    long = generate_text(60, 2)
    items = [(1, short), (1, short), (2, long), (None, generate_text(20, 3))]
    items += [(4, None), (5, "?!"), (6, "the")]
    texts = [
        f"{generate_text(20_000, 4)} {short.upper().replace(' ', ', ')}! {generate_text(20_000, 5)}",
        f"{replace_words(long, 10, 40)}\n{short}",
        f"{long[: len(long) // 2]} {generate_text(500, 6)} {long[len(long) // 2 :]}",
        f"{generate_text(20, 3)}.",
        long[: len(long) // 3],
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, short)]
    expected = find_exact_matches(rows, items)
    config = ContainmentConfig(block_bytes=block_bytes)
    contaminated_pairs = {
        (0, 1),
        (1, 1),
        (1, 2),
        (2, 2),
        (3, None),
        (None, 1),
        (len(rows) - 3, 6),
    }
    assert {pair[:2] for pair in expected} == contaminated_pairs
    assert_rows_equal(
        find_benchmark_matches(documents(spark, rows), benchmark(spark, items), config),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [1000, 1 << 20])
def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(
    spark, block_bytes
):
    item = generate_text(30, 1)
    config = ContainmentConfig(block_bytes=block_bytes)
    clean = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    docs = documents(spark, [*clean, (1, item), (None, item)])
    items = benchmark(spark, [(1, item)])
    assert_rows_equal(drop_contaminated(docs, items, config), documents(spark, clean))
    flags = (
        flag_contaminated(docs, items, config)
        .groupBy("contaminated", "n_items")
        .count()
    )
    assert_rows_equal(flags, [(False, 0, 4), (True, 1, 2)])


def test_filter_plan_has_no_join_or_shuffle(spark, corpus_dir, capsys):
    docs, items = (
        jobs.read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    drop_contaminated(docs, items).explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_documents_or_benchmark(spark, no_documents):
    assert flag_contaminated(
        no_documents, benchmark(spark, [(1, generate_text(9, 1))])
    ).isEmpty()
    flags = flag_contaminated(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert_rows_equal(flags, [(1, False, 0, 0.0)])
