"""Tests for BagMinHash and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm import jobs, near_dedup
from cohortline.llm.bag_minhash import Bags, compute_signatures, weighted_jaccard
from cohortline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import assert_rows_equal


def bag(text):
    words = (text or "").encode().lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)))


def jaccard_similarity(a, b):
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap / (a.total() + b.total() - overlap) if overlap else 0.0


def brute_force_near_dedup(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    bags, clusters = [bag(text) for _, text in rows], [{n} for n in range(len(rows))]
    sizes = [shingle_counts.total() for shingle_counts in bags]
    for a, b in combinations(range(len(rows)), 2):
        is_candidate = b not in clusters[a] and 0.7 < sizes[a] / sizes[b] < 1.3
        if is_candidate and jaccard_similarity(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if n in merged else cluster for n, cluster in enumerate(clusters)
            ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (ids[n], ids[min(cluster)], len(cluster), n == min(cluster))
        for n, cluster in enumerate(clusters)
    ]


@pytest.mark.parametrize(
    "weights",
    [
        ([1, 1, 1], [1, 1, 0]),
        ([3], [4]),
        ([5, 1, 40], [7, 9, 33]),
        ([1000, 2], [700, 600]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(weights):
    weight_matrix = np.array(weights)
    shingles = np.tile(np.arange(weight_matrix.shape[1], dtype=np.uint64) * 977, (2, 1))
    nonzero = weight_matrix > 0
    bags = Bags(
        shingles[nonzero],
        weight_matrix[nonzero],
        np.append(0, nonzero.sum(axis=1).cumsum()),
    )
    left, right = compute_signatures(bags, 20_000)
    exact_jaccard = weight_matrix.min(axis=0).sum() / weight_matrix.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(exact_jaccard, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(9, 1) * 30,
        generate_text(3000, 2),
    ]
    batch_signatures = compute_signatures(Bags.of(pa.array(texts), 5), 192)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            compute_signatures(Bags.of(pa.array([text]), 5), 192) == signature
        ).all()


def test_weighted_jaccard_counts_repeated_shingles():
    left_texts = ["a b c d e " * 8, generate_text(60, 1), "", "a b"]
    right_texts = [
        "a b c d e " * 2,
        replace_words(generate_text(60, 1), 30).upper(),
        " ",
        "a c",
    ]
    similarities = weighted_jaccard(
        *(Bags.of(pa.array(texts), 5) for texts in (left_texts, right_texts))
    )
    assert similarities.tolist() == [6 / 36, 51 / 61, 1, 0]


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert_rows_equal(
        jobs.near_duplicate_classes(spark, corpus_dir),
        brute_force_near_dedup(corpus_texts.items()),
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    base = generate_text(49, 1)
    long_text = generate_text(30_000, 2)
    chain = [
        replace_words(generate_text(80, 3), *range(5, 5 + 10 * num_edits, 10))
        for num_edits in range(7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        long_text,
        replace_words(long_text, *range(0, 30_000, 100)),
    ]
    texts += [
        base,
        replace_words(base, 20),
        generate_text(48, 4),
        replace_words(generate_text(48, 4), 20),
        "the " * 2000,
    ]
    rows = [
        *enumerate(texts),
        (4, "a"),
        (None, base),
        (None, "nameless"),
        (5, "another text"),
    ]
    assert jaccard_similarity(bag(base), bag(replace_words(base, 20))) == 0.8
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows)
    )


def test_skewed_buckets_do_not_miss_matches(spark):
    rng = random.Random(0)
    template = generate_text(120, 1)
    edits = [rng.sample(range(0, 120, 6), rng.randint(2, 6)) for _ in range(150)]
    texts = [replace_words(template, *positions) for positions in edits]
    config = SimilarityConfig(bands=12, band_slots=1, block_shingles=16 * 1024)
    expected = brute_force_near_dedup(enumerate(texts))
    assert 10 < len({class_id for _, class_id, *_ in expected}) < 140
    assert_rows_equal(
        find_near_duplicates(documents(spark, enumerate(texts)), config), expected
    )


@pytest.fixture
def dealt(monkeypatch):
    """Record the number of texts sent to each round of tiled comparisons."""
    row_counts = []

    def with_row_count(func):
        def wrapper(candidates):
            row_counts.append(func(candidates).count())
            return func(candidates)

        return wrapper

    for name in ("_lone_blocks", "_tiles"):
        monkeypatch.setattr(near_dedup, name, with_row_count(getattr(near_dedup, name)))
    return row_counts


def test_templated_pages_are_shuffled_about_once_per_band(spark, dealt):
    rng = random.Random(0)
    template = generate_text(200, 1)
    edits = ([n for n in range(5, 200, 10) if rng.random() < 0.5] for _ in range(1500))
    pages = [replace_words(template, *positions) for positions in edits]
    config = SimilarityConfig(block_shingles=32 * 1024)
    clusters = find_near_duplicates(documents(spark, enumerate(pages)), config)
    assert clusters.where("class_size > 1400").count() > 1400
    assert len(dealt) == 2 and sum(dealt) < 1.5 * config.bands * len(pages)


def test_large_clusters_and_boilerplate_skip_tiled_comparison(spark, dealt):
    near_duplicates = [
        replace_words(generate_text(200, 1), n % 200, tag=f"v{n}x") for n in range(1500)
    ]
    boilerplate = [
        f"{generate_text(80, 2)} {generate_text(25, n)}" for n in range(10, 1510)
    ]
    clusters = find_near_duplicates(
        documents(spark, enumerate(near_duplicates + boilerplate))
    )
    assert_rows_equal(clusters.groupBy("class_size").count(), [(1500, 1500), (1, 1500)])
    assert dealt == [0]


def test_keeps_one_unmodified_row_per_cluster_with_broadcast_disabled(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cohortline.llm.corpus.BROADCAST_ROWS", -1)
    monkeypatch.setattr("cohortline.operators.components.BROADCAST_EDGES", -1)
    text = generate_text(100, 1)
    docs = documents(
        spark,
        [
            (2, text),
            (1, replace_words(text, 50)),
            (1, replace_words(text, 50)),
            (3, None),
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        documents(spark, [(1, replace_words(text, 50)), (3, None)]),
    )


def test_empty_input(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
